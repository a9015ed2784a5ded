SELECT * FROM web_events WHERE shard <= '20201215'

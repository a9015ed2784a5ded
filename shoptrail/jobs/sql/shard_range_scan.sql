SELECT
    shard, count(*) AS events, sum(item_count)::BIGINT AS item_entries,
    count(*) FILTER (event_date <> shard) AS other_day_events,
    min(hit_time) AS first_time, max(hit_time) AS last_time
FROM flat_events
WHERE in_period
GROUP BY shard

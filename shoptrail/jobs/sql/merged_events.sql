-- The events after each re-exported shard was replaced by its newest export.
SELECT * FROM web_events ANTI JOIN restated_events USING (shard)
UNION ALL BY NAME
SELECT * FROM restated_events QUALIFY exported_at = max(exported_at) OVER (PARTITION BY shard)

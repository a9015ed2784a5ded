-- events: merged_events
-- One source per day and one copy per event, without the heavy visitors.
WITH current AS (
    SELECT * REPLACE (regexp_replace(shard, '^intraday_', '') AS shard)
    FROM web_events e
    WHERE NOT EXISTS (
        SELECT 1 FROM web_events d
        WHERE e.shard = 'intraday_' || d.shard AND NOT starts_with(d.shard, 'intraday_')
    )
), kept AS MATERIALIZED (
    SELECT * FROM current
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id, event_timestamp, event_name, event_params, items
        ORDER BY shard, event_server_timestamp_offset
    ) = 1
), visitors AS (
    SELECT user_pseudo_id, count(*) AS events FROM kept WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM kept ANTI JOIN (
    SELECT user_pseudo_id FROM visitors
    WHERE events >= 10 * (SELECT list_sort(list(events))[(count(*) + 1) // 2] FROM visitors)
) USING (user_pseudo_id)

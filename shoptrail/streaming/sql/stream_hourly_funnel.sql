WITH marked AS (
    SELECT *, coalesce(event_server_timestamp_offset, 0) > 72 * 3600e6 AS is_late
    FROM flat_events JOIN funnel_steps USING (event_name)
)
SELECT
    date_trunc('hour', hit_time) AS hour_start, funnel_action, device.category,
    count(*) FILTER (NOT is_late) AS events,
    sum(if(is_late, 0, item_count))::BIGINT AS item_entries,
    count(*) FILTER (is_late) AS too_late
FROM marked
GROUP BY ALL

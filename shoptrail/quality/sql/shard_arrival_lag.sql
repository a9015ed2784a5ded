WITH dated AS (
    SELECT try_strptime(event_date, '%Y%m%d')::DATE AS day,
        (try_strptime(shard, '%Y%m%d')::DATE - day)::INT AS days_late
    FROM web_events
    WHERE regexp_full_match(event_date, '[0-9]{8}') AND regexp_full_match(shard, '[0-9]{8}')
)
SELECT
    day, days_late, count(*) AS events,
    sum(events) OVER (PARTITION BY day ORDER BY days_late) / sum(events) OVER (PARTITION BY day)
        AS share_arrived
FROM dated
WHERE days_late IS NOT NULL
GROUP BY day, days_late

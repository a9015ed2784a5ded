WITH grid AS (
    SELECT event_name,
        strftime(unnest(generate_series(DATE '2020-10-25', DATE '2021-01-31', INTERVAL 1 DAY)),
            '%Y%m%d') AS shard
    FROM (SELECT DISTINCT event_name FROM web_events)
), volumes AS (
    SELECT shard, event_name, count(event_timestamp) AS events,
        median(events) OVER (
            PARTITION BY event_name ORDER BY shard ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        )::BIGINT AS usual
    FROM grid
    LEFT JOIN web_events USING (shard, event_name)
    GROUP BY shard, event_name
)
SELECT *,
    CASE
        WHEN sum(events) OVER (PARTITION BY shard) = 0 THEN 'missing_shard'
        WHEN usual >= 10 AND events < usual / 2 THEN 'low'
        ELSE 'ok'
    END AS status
FROM volumes
WHERE shard >= '20201101'

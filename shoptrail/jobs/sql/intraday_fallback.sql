WITH marked AS (
    SELECT *, starts_with(shard, 'intraday_') AS provisional,
        if(provisional, shard[10:], shard) AS day,
        provisional = bool_and(provisional) OVER (PARTITION BY day) AS kept
    FROM flat_events
)
SELECT
    day, if(bool_and(provisional), 'intraday', 'daily') AS source,
    count(*) FILTER (kept) AS events, count(*) FILTER (NOT kept) AS superseded,
    count(DISTINCT session_id) FILTER (kept) AS sessions,
    count(*) FILTER (kept AND event_name = 'purchase') AS purchases
FROM marked
GROUP BY day

WITH paced AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS in_minute
    FROM flat_events
    WHERE user_pseudo_id IS NOT NULL
), visitors AS (
    SELECT user_pseudo_id, count(*) AS events,
        count(*) / (SELECT count(*) FROM web_events) AS event_share,
        count(DISTINCT session_id) AS sessions, count(DISTINCT hit_time::DATE) AS active_days,
        max(in_minute) AS peak_minute
    FROM paced
    GROUP BY user_pseudo_id
)
SELECT * FROM visitors
WHERE events >= 10 * (SELECT list_sort(list(events))[(count(*) + 1) // 2] FROM visitors)

WITH paused AS (
    SELECT *, hit_time > lag(hit_time) OVER visitor + INTERVAL 30 MINUTES AS opens
    FROM flat_events
    WHERE user_pseudo_id IS NOT NULL
    WINDOW visitor AS (PARTITION BY user_pseudo_id ORDER BY hit_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_pseudo_id ORDER BY hit_time) AS number
    FROM paused
)
SELECT
    user_pseudo_id, min(hit_time) AS start_time, max(hit_time) AS end_time, count(*) AS events,
    count(*) FILTER (event_name = 'view_search_results') AS searches,
    count(*) FILTER (event_name = 'view_item') AS product_views,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered
GROUP BY user_pseudo_id, number

WITH marked AS (
    SELECT *, count(DISTINCT user_pseudo_id) OVER (PARTITION BY session_id, hit_time) AS present
    FROM visit_events
)
SELECT
    session_id, count(DISTINCT user_pseudo_id) AS users, count(*) AS events,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS buyers,
    count(DISTINCT hit_time) FILTER (present > 1) AS shared_instants,
    min(hit_time) AS first_time, max(hit_time) AS last_time
FROM marked
GROUP BY session_id
HAVING users > 1

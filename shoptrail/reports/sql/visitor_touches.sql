-- Each visitor's discovery methods in time order, up to their first purchase.
WITH visitors AS (
    SELECT user_pseudo_id, min(hit_time) FILTER (funnel_action = '6.purchase') AS bought_at
    FROM action_log
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY ALL
), touched AS (
    SELECT user_pseudo_id, list(disco_action ORDER BY hit_time, disco_action) AS methods
    FROM (SELECT DISTINCT user_pseudo_id, hit_time, disco_action FROM discovery_actions)
    JOIN visitors USING (user_pseudo_id)
    WHERE bought_at IS NULL OR hit_time <= bought_at
    GROUP BY ALL
)
SELECT user_pseudo_id, bought_at IS NOT NULL AS is_buyer, coalesce(methods, []) AS touches
FROM visitors
LEFT JOIN touched USING (user_pseudo_id)

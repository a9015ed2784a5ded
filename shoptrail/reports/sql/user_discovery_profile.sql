WITH usage AS (
    SELECT user_pseudo_id, disco_action, count(DISTINCT hit_time) AS uses, min(hit_time) AS since
    FROM discovery_actions
    GROUP BY ALL
), habits AS (
    SELECT user_pseudo_id,
        first(disco_action ORDER BY uses DESC, disco_action) AS most_used,
        first(disco_action ORDER BY since, disco_action) AS earliest
    FROM usage
    GROUP BY ALL
)
SELECT
    user_pseudo_id,
    count(DISTINCT hit_time) FILTER (disco_action = 'landPLP') AS plp_landings,
    count(DISTINCT hit_time) FILTER (disco_action = 'landPDP') AS pdp_landings,
    count(DISTINCT hit_time) FILTER (disco_action = 'clicked_promotion') AS promotion_clicks,
    count(DISTINCT hit_time) FILTER (disco_action = 'search') AS searches,
    coalesce(most_used, 'navigation') AS favourite,
    coalesce(earliest, 'navigation') AS first_discovery,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT hit_time) FILTER (funnel_action = '6.purchase') AS purchases,
    max(hit_time) AS last_seen
FROM action_log
LEFT JOIN habits USING (user_pseudo_id)
WHERE user_pseudo_id IS NOT NULL
GROUP BY ALL

WITH landings AS (
    SELECT DISTINCT session_id, disco_action
    FROM discovery_actions
    WHERE disco_action IN ('landPLP', 'landPDP')
), buying AS (
    SELECT DISTINCT session_id FROM funnel_actions WHERE funnel_action = '6.purchase'
)
SELECT
    disco_action, source_medium, campaign_name,
    count(*) AS sessions, count(buying.session_id) AS purchase_sessions,
    sessions / sum(count(*)) OVER (PARTITION BY disco_action) AS landing_share,
    purchase_sessions / sessions AS conversion_rate
FROM landings
JOIN session_attributes USING (session_id)
LEFT JOIN buying ON buying.session_id = landings.session_id
GROUP BY 1, 2, 3

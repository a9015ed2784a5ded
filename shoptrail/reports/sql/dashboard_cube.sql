SELECT
    grouping(disco_action, category, region, source_medium)::INT AS rolled_up,
    disco_action, category, region, source_medium,
    count(*) AS actions, count(DISTINCT session_id) AS sessions,
    count(DISTINCT pdpViews) AS pdp_sessions, count(DISTINCT atb) AS atb_sessions,
    count(DISTINCT purchase) AS purchase_sessions
FROM journey_table
GROUP BY CUBE (disco_action, category, region, source_medium)
HAVING actions > 0

SELECT
    disco_action, count(*) AS actions,
    count(*) FILTER (sku IS NULL OR sku IN ('', '(not set)')) AS missing_sku,
    count(DISTINCT session_id) AS sessions, count(DISTINCT pdpViews) AS pdp_sessions,
    count(DISTINCT purchase) AS purchase_sessions,
    purchase_sessions / nullif(pdp_sessions, 0) AS conversion_rate
FROM journey_table
GROUP BY disco_action

SELECT
    disco_action,
    count(DISTINCT impressions) AS impression_sessions, count(DISTINCT clicks) AS click_sessions,
    count(DISTINCT pdpViews) AS pdp_sessions, count(DISTINCT atw) AS atw_sessions,
    count(DISTINCT atb) AS atb_sessions, count(DISTINCT purchase) AS purchase_sessions
FROM journey_table
GROUP BY ALL

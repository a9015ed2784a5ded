SELECT
    disco_action, sum(j.revenue) AS revenue, sum(items)::BIGINT AS units,
    count(DISTINCT session_id) AS purchase_sessions,
    sum(j.revenue) / nullif(units, 0) AS revenue_per_unit,
    sum(j.revenue) / purchase_sessions AS revenue_per_session
FROM journey_table j
WHERE funnel_action = '6.purchase'
GROUP BY disco_action

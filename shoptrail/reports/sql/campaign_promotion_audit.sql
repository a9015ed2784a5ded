WITH promoted AS (SELECT * FROM journey_table WHERE disco_action = 'clicked_promotion'),
campaigns AS (
    SELECT campaign_name, count(DISTINCT session_id) AS sessions,
        count(DISTINCT pdpViews) AS pdp_sessions, count(DISTINCT purchase) AS purchase_sessions,
        purchase_sessions / nullif(pdp_sessions, 0) AS conversion_rate,
        (SELECT count(DISTINCT purchase) / nullif(count(DISTINCT pdpViews), 0) FROM promoted)
            AS overall_rate
    FROM promoted
    GROUP BY campaign_name
)
SELECT *, (conversion_rate < overall_rate) IS TRUE AS underperforming FROM campaigns

WITH rates AS (
    SELECT disco_action, pdp_sessions, purchase_sessions,
        purchase_sessions / nullif(pdp_sessions, 0) AS conversion_rate
    FROM discovery_funnel
)
SELECT *,
    if(conversion_rate IS NULL, NULL, rank() OVER (ORDER BY conversion_rate DESC)) AS conversion_rank
FROM rates

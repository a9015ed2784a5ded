WITH weeks AS (
    SELECT date_trunc('week', hit_time)::DATE AS week_start, disco_action,
        count(DISTINCT pdpViews) AS pdp_sessions, count(DISTINCT purchase) AS purchase_sessions,
        purchase_sessions / nullif(pdp_sessions, 0) AS conversion_rate
    FROM journey_table
    GROUP BY 1, 2
)
SELECT w.*, previous.conversion_rate AS previous_rate,
    sum(w.purchase_sessions) OVER to_date::BIGINT AS purchase_sessions_to_date
FROM weeks w
LEFT JOIN weeks previous
    ON previous.disco_action = w.disco_action AND previous.week_start = w.week_start - 7
WINDOW to_date AS (PARTITION BY w.disco_action ORDER BY w.week_start)

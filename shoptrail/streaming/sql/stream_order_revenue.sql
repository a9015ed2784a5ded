WITH transactions AS (
    SELECT min(hit_time)::DATE AS day, max(ecommerce.purchase_revenue) AS amount, count(*) AS reports
    FROM flat_events
    WHERE event_name = 'purchase' AND ecommerce.transaction_id NOT IN ('', '(not set)')
    GROUP BY ecommerce.transaction_id
)
SELECT day, count(*) AS orders, sum(amount) AS revenue, sum(reports - 1)::BIGINT AS extra_reports
FROM transactions
GROUP BY day

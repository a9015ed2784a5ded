WITH reports AS (
    SELECT *, nullif(nullif(ecommerce.transaction_id, ''), '(not set)') AS transaction_id
    FROM flat_events
    WHERE in_period AND event_name = 'purchase'
)
SELECT
    transaction_id, user_pseudo_id, hit_time AS order_time, session_id,
    max(ecommerce.purchase_revenue) OVER same_order AS revenue,
    max(ecommerce.total_item_quantity) OVER same_order AS units,
    count(*) OVER same_order AS reports
FROM reports
WINDOW same_order AS (
    PARTITION BY transaction_id, if(transaction_id IS NULL, (user_pseudo_id, hit_time), NULL)
)
QUALIFY row_number() OVER (same_order ORDER BY hit_time, user_pseudo_id, session_id) = 1

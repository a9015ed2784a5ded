WITH clicks AS (
    SELECT DISTINCT user_pseudo_id, hit_time AS click_time
    FROM flat_events
    WHERE event_name = 'select_promotion' AND user_pseudo_id IS NOT NULL
)
SELECT c.*, p.hit_time AS purchase_time, p.ecommerce.purchase_revenue AS revenue
FROM clicks c
LEFT JOIN (SELECT * FROM flat_events WHERE event_name = 'purchase') p
    ON p.user_pseudo_id = c.user_pseudo_id
    AND p.hit_time BETWEEN click_time AND click_time + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY c.user_pseudo_id, click_time ORDER BY purchase_time, revenue DESC
) = 1

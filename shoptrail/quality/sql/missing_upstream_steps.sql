WITH firsts AS (
    SELECT user_pseudo_id, session_id, sku, funnel_action, min(hit_time) AS reached_at,
        MAP {
            '2.click': '1.impression', '5.atb': '3.pdpView', '6.purchase': '5.atb'
        }[funnel_action] AS needed
    FROM product_actions
    WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    c.reached_at::DATE AS day, c.funnel_action, count(*) AS cases,
    count(*) - count(n.sku) AS missing, missing / cases AS missing_rate
FROM firsts c
LEFT JOIN firsts n
    ON n.user_pseudo_id = c.user_pseudo_id AND n.session_id = c.session_id AND n.sku = c.sku
    AND n.funnel_action = c.needed AND n.reached_at <= c.reached_at
WHERE c.needed IS NOT NULL
GROUP BY 1, 2

WITH actions AS (
    SELECT * FROM product_actions WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
), saved AS (
    SELECT user_pseudo_id, session_id, sku, funnel_action, min(hit_time) AS saved_at
    FROM actions
    WHERE funnel_action IN ('4.atw', '5.atb')
    GROUP BY ALL
), settled AS (
    SELECT s.*,
        CASE
            WHEN bool_or(p.session_id = s.session_id) THEN 'bought'
            WHEN bool_or(p.hit_time <= saved_at + INTERVAL 168 HOURS) THEN 'recovered'
            ELSE 'abandoned'
        END AS outcome
    FROM saved s
    LEFT JOIN (SELECT * FROM actions WHERE funnel_action = '6.purchase') p
        ON p.user_pseudo_id = s.user_pseudo_id AND p.sku = s.sku AND p.hit_time >= saved_at
    GROUP BY ALL
)
SELECT
    sku, funnel_action, count(*) AS saves,
    count(*) FILTER (outcome = 'bought') AS bought,
    count(*) FILTER (outcome = 'recovered') AS recovered,
    count(*) FILTER (outcome = 'abandoned') AS abandoned
FROM settled
GROUP BY ALL

WITH touches AS (
    SELECT o.revenue AS amount, coalesce(t.disco_action, 'navigation') AS label,
        coalesce(0.5 ^ ((epoch_us(order_time) - epoch_us(hit_time)) / 604800e6), 1) AS weight,
        row_number() OVER (of_order ORDER BY hit_time, t.disco_action) AS place,
        count(*) OVER of_order AS places, sum(weight) OVER of_order AS weights
    FROM clean_orders o
    LEFT JOIN (SELECT DISTINCT user_pseudo_id, hit_time, disco_action FROM discovery_actions) t
        ON t.user_pseudo_id = o.user_pseudo_id
        AND hit_time BETWEEN order_time - INTERVAL 720 HOURS AND order_time
    WINDOW of_order AS (PARTITION BY transaction_id, o.user_pseudo_id, order_time)
), credits AS (
    SELECT label, amount, unnest(['first', 'last', 'linear', 'time_decay']) AS model,
        unnest([(place = 1)::INT, (place = places)::INT, 1 / places, weight / weights]) AS credit
    FROM touches
)
SELECT
    model, label AS disco_action,
    sum(credit) AS orders, sum(credit * coalesce(amount, 0)) AS revenue
FROM credits
WHERE credit > 0
GROUP BY ALL

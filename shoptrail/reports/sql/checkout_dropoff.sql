WITH baskets AS (
    SELECT DISTINCT ON (user_pseudo_id, session_id)
        user_pseudo_id, session_id, hit_time AS added_at, device.category
    FROM visit_events
    WHERE event_name = 'add_to_cart'
    ORDER BY hit_time, device.category NULLS FIRST
),
visits AS (
    SELECT category,
        min(hit_time) FILTER (event_name = 'begin_checkout' AND hit_time >= added_at) AS began_at,
        max(hit_time) FILTER (event_name = 'purchase') AS bought_at
    FROM baskets JOIN visit_events USING (user_pseudo_id, session_id)
    GROUP BY user_pseudo_id, session_id, category
)
SELECT
    category, count(*) AS basket_visits, count(began_at) AS checkout_visits,
    count(*) FILTER (bought_at >= began_at) AS purchase_visits,
    purchase_visits / nullif(checkout_visits, 0) AS completion_rate
FROM visits
GROUP BY category

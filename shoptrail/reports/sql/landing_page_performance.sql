WITH starts AS (
    SELECT user_pseudo_id, session_id,
        min((event_timestamp, regexp_extract(url, '^[^?#]*')))[2] AS landing_page
    FROM visit_events
    WHERE event_name = 'session_start' AND url IS NOT NULL
    GROUP BY ALL
), instants AS (
    SELECT user_pseudo_id, session_id, event_name, max(ecommerce.purchase_revenue) AS amount
    FROM visit_events
    GROUP BY 1, 2, 3, event_timestamp
), totals AS (
    SELECT user_pseudo_id, session_id,
        count(*) FILTER (event_name = 'page_view') AS page_views,
        count(*) FILTER (event_name = 'purchase') AS purchases,
        sum(amount) FILTER (event_name = 'purchase') AS spent
    FROM instants
    GROUP BY ALL
)
SELECT
    landing_page, count(*) AS visits, count(*) FILTER (page_views <= 1) AS bounces,
    count(*) FILTER (purchases > 0) AS purchase_visits, sum(spent) AS revenue,
    purchase_visits / visits AS conversion_rate
FROM starts
JOIN totals USING (user_pseudo_id, session_id)
GROUP BY landing_page

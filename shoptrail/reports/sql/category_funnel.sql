WITH placed AS (
    SELECT j.*,
        coalesce(nullif(string_split(category_path, '/')[1], ''), '(unknown)') AS level_1,
        coalesce(nullif(string_split(category_path, '/')[2], ''), '(unknown)') AS level_2
    FROM journey_table j
    LEFT JOIN product_feed_merge ON item_id = sku
)
SELECT
    disco_action, level_1, level_2, count(*) AS actions, count(DISTINCT pdpViews) AS pdp_sessions,
    count(DISTINCT atb) AS atb_sessions, count(DISTINCT purchase) AS purchase_sessions,
    purchase_sessions / nullif(pdp_sessions, 0) AS conversion_rate
FROM placed
GROUP BY disco_action, level_1, ROLLUP (level_2)

SELECT
    disco_action, row_number() OVER best::INT AS position, sku, purchase_sessions,
    purchase_sessions / sum(purchase_sessions) OVER (PARTITION BY sku) AS sku_share
FROM product_funnel
WHERE purchase_sessions > 0
WINDOW best AS (PARTITION BY disco_action ORDER BY purchase_sessions DESC, sku)
QUALIFY position <= 10

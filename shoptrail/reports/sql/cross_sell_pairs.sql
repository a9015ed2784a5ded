WITH entries AS (
    SELECT ecommerce.transaction_id, entry.item_id AS sku, count(*) OVER (PARTITION BY sku) AS holders
    FROM item_entries
    WHERE event_name = 'purchase'
        AND ecommerce.transaction_id NOT IN ('', '(not set)') AND sku NOT IN ('', '(not set)')
    GROUP BY 1, 2
)
SELECT
    a.sku, row_number() OVER (PARTITION BY a.sku ORDER BY count(*) DESC, b.sku)::INT AS position,
    b.sku AS partner, count(*) AS orders_together, count(*) / a.holders AS confidence,
    confidence / (b.holders / (SELECT count(DISTINCT transaction_id) FROM entries)) AS lift
FROM entries a
JOIN entries b ON b.transaction_id = a.transaction_id AND b.sku <> a.sku
GROUP BY a.sku, a.holders, b.sku, b.holders
QUALIFY position <= 5

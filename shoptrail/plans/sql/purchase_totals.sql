SELECT
    session_id, entry.item_id,
    sum(ecommerce.purchase_revenue) AS revenue, count(ecommerce.total_item_quantity) AS items
FROM item_entries
WHERE in_period AND event_name = 'purchase'
GROUP BY ALL

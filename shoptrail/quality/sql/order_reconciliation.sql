WITH purchases AS (
    SELECT user_pseudo_id, event_timestamp, item_count, unnest(ecommerce),
        list_sum([i.item_revenue FOR i IN items]) AS item_revenue,
        list_sum([i.quantity FOR i IN items])::BIGINT AS item_quantity
    FROM flat_events
    WHERE event_name = 'purchase'
)
SELECT
    user_pseudo_id, event_timestamp, transaction_id,
    unnest(list_distinct([
        if(coalesce(transaction_id, '') IN ('', '(not set)'), 'no_transaction_id', NULL),
        if(item_count = 0, 'no_items', NULL),
        if(purchase_revenue IS NULL, 'no_revenue', NULL),
        if(total_item_quantity IS NULL, 'no_quantity', NULL),
        if(abs(purchase_revenue - item_revenue) > 0.005, 'revenue_differs', NULL),
        if(total_item_quantity <> item_quantity, 'quantity_differs', NULL)
    ])) AS problem,
    purchase_revenue, item_revenue, total_item_quantity, item_quantity
FROM purchases

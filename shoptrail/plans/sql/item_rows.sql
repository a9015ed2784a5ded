SELECT
    event_date, hit_time AS event_timestamp, user_pseudo_id, session_id, event_name,
    entry.item_id, entry.promotion_name,
    ecommerce.purchase_revenue AS revenue, ecommerce.total_item_quantity AS items
FROM item_entries
WHERE in_period

SELECT
    shard, event_name, count(*) AS events,
    count(*) - count(user_pseudo_id) AS no_user, count(*) - count(session_id) AS no_session,
    count(*) FILTER (item_count = 0) AS no_items, sum(item_count)::BIGINT AS item_entries,
    coalesce(sum(len([i FOR i IN items IF coalesce(i.item_id, '') IN ('', '(not set)')])), 0)::BIGINT
        AS missing_sku,
    count(*) FILTER (event_name = 'purchase' AND ecommerce.purchase_revenue IS NULL) AS no_revenue
FROM flat_events
GROUP BY ALL

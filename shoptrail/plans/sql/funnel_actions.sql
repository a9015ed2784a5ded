-- The items of the period's funnel events.
SELECT user_pseudo_id, session_id, hit_time, funnel_action, entry.item_id AS sku
FROM item_entries JOIN funnel_steps USING (event_name)
WHERE in_period

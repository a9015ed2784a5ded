-- events: human_events
-- The same events with borrowed session ids in front of their parameters, and with found SKUs.
WITH borrowed AS (
    SELECT DISTINCT user_pseudo_id, event_timestamp, session_id AS borrowed_id
    FROM repair_missing_sessions
), places AS (
    SELECT items, unnest(items) AS entry, generate_subscripts(items, 1) AS place
    FROM (SELECT DISTINCT items FROM web_events)
), relisted AS (
    SELECT items, list(
        if(sku IS NULL, entry, struct_update(entry, item_id := sku)) ORDER BY place
    ) AS found_items
    FROM places JOIN repair_missing_skus r
        ON r.item_id IS NOT DISTINCT FROM entry.item_id
        AND r.item_name IS NOT DISTINCT FROM entry.item_name
    GROUP BY items
)
SELECT
    shard, event_date, event_timestamp, user_pseudo_id, event_name,
    if(session_id IS NULL AND borrowed_id IS NOT NULL, list_prepend({
        key: 'ga_session_id',
        value: {string_value: NULL, int_value: borrowed_id, double_value: NULL}
    }, event_params), event_params) AS event_params,
    coalesce(found_items, items) AS items,
    ecommerce, device, geo, traffic_source, user_id, event_server_timestamp_offset
FROM flat_events
LEFT JOIN borrowed USING (user_pseudo_id, event_timestamp)
LEFT JOIN relisted USING (items)

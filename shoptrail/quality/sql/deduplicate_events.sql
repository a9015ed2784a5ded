SELECT
    shard, user_pseudo_id, event_timestamp, event_name, session_id, item_count,
    event_server_timestamp_offset, count(*) OVER same_event AS copies
FROM flat_events
WINDOW same_event AS (PARTITION BY user_pseudo_id, event_timestamp, event_name, event_params, items)
QUALIFY row_number() OVER (same_event ORDER BY shard, event_server_timestamp_offset) = 1

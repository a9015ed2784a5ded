-- The events of all shards that have both a visitor and a session id.
SELECT * FROM flat_events WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL

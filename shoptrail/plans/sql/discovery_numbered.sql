SELECT user_pseudo_id, row_number() OVER history AS lvl_1_rn, session_id, hit_time, disco_action
FROM discovery_actions
WINDOW history AS (
    PARTITION BY user_pseudo_id ORDER BY hit_time, disco_action, session_id NULLS FIRST
)

SELECT f.*, coalesce(t.disco_action, 'navigation') AS disco_action, t.hit_time AS disco_time
FROM funnel_actions f
ASOF LEFT JOIN visit_touches t
    ON t.visitor = [f.user_pseudo_id] AND t.session_id = f.session_id AND t.hit_time <= f.hit_time
WHERE f.session_id IS NOT NULL

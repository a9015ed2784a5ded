SELECT
    j.funnel_action, j.disco_action AS exact_label, t.disco_action AS last_touch_label,
    count(*) AS actions, count(DISTINCT j.session_id) AS sessions,
    actions / sum(actions) OVER (PARTITION BY j.funnel_action, j.disco_action) AS share
FROM journey_table j
JOIN (SELECT DISTINCT user_pseudo_id, session_id, hit_time, disco_action FROM journey_last_touch) t
    ON t.user_pseudo_id IS NOT DISTINCT FROM j.user_pseudo_id
    AND t.session_id = j.session_id AND t.hit_time = j.hit_time
GROUP BY 1, 2, 3

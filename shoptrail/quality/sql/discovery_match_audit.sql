WITH item_instants AS (SELECT DISTINCT session_id, hit_time, true AS matched FROM funnel_actions)
SELECT
    disco_action, count(*) AS actions, actions - count(session_id) AS no_session,
    count(session_id) - count(matched) AS no_item_event, count(matched) AS effective,
    effective / actions AS effective_share
FROM discovery_actions LEFT JOIN item_instants USING (session_id, hit_time)
GROUP BY disco_action

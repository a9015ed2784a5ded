SELECT r.*, discoveries
FROM funnel_ranked r
JOIN (SELECT session_id, hit_time, count(*) AS discoveries FROM discovery_actions GROUP BY ALL)
    USING (session_id, hit_time)
WHERE discoveries > 1

WITH effective AS (
    SELECT session_id, hit_time, list(lvl_1_rn) AS numbers,
        max(max(lvl_1_rn)) OVER (PARTITION BY session_id ORDER BY hit_time) AS largest
    FROM discovery_numbered SEMI JOIN funnel_actions USING (session_id, hit_time)
    GROUP BY session_id, hit_time
)
SELECT f.*, unnest(if(e.hit_time = f.hit_time, e.numbers, [coalesce(e.largest, 0)])) AS lvl_1_rank
FROM funnel_actions f
ASOF LEFT JOIN effective e ON e.session_id = f.session_id AND e.hit_time <= f.hit_time
WHERE f.session_id IS NOT NULL

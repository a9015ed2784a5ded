WITH orphans AS (SELECT *, row_number() OVER () AS orphan FROM flat_events WHERE session_id IS NULL)
SELECT
    o.user_pseudo_id, o.event_timestamp, o.event_name, d.session_id,
    d.event_timestamp - o.event_timestamp AS gap_micros
FROM orphans o
LEFT JOIN visit_events d
    ON d.user_pseudo_id = o.user_pseudo_id
    AND d.hit_time BETWEEN o.hit_time - INTERVAL 30 MINUTES AND o.hit_time + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY orphan ORDER BY abs(gap_micros), gap_micros, d.session_id) = 1

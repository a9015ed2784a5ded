WITH entries AS (
    SELECT (user_pseudo_id, session_id) AS visit, disco_action || ' ' || funnel_action AS from_node,
        lead(from_node, 1, 'exit') OVER (PARTITION BY visit ORDER BY hit_time, funnel_action)
            AS to_node
    FROM journey_last_touch
)
SELECT
    from_node, to_node, count(*) AS moves, count(DISTINCT visit) AS visits,
    moves / sum(moves) OVER (PARTITION BY from_node) AS share
FROM entries
WHERE from_node <> to_node
GROUP BY 1, 2

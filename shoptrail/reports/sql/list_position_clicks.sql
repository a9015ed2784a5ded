WITH entries AS (
    SELECT user_pseudo_id, session_id, hit_time, event_name,
        unnest(items) AS entry, generate_subscripts(items, 1)::INT AS position
    FROM visit_events
),
shown AS (
    SELECT * FROM entries
    WHERE event_name = 'view_item_list' AND entry.item_id NOT IN ('', '(not set)')
),
clicked AS (
    SELECT (
        SELECT {'list': s.entry.item_list_name, 'position': s.position} FROM shown s
        WHERE s.user_pseudo_id = c.user_pseudo_id AND s.session_id = c.session_id
            AND s.entry.item_id = c.entry.item_id AND s.hit_time <= c.hit_time
        ORDER BY s.hit_time DESC, s.entry.item_list_name DESC NULLS LAST, s.position DESC
        LIMIT 1
    ) AS place
    FROM entries c
    WHERE event_name = 'select_item'
)
SELECT
    item_list_name, position, count(*) FILTER (NOT is_click) AS impressions,
    count(*) FILTER (is_click) AS clicks, clicks / impressions AS click_rate
FROM (
    SELECT entry.item_list_name, position, false AS is_click FROM shown
    UNION ALL
    SELECT place.list, place.position, true FROM clicked WHERE place IS NOT NULL
)
GROUP BY item_list_name, position

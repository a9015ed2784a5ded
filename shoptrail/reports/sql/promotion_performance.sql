WITH contacts AS (
    SELECT *, (user_pseudo_id, session_id) AS visit,
        EXISTS (
            SELECT 1 FROM visit_events p
            WHERE p.event_name = 'purchase' AND p.hit_time >= e.hit_time
                AND p.user_pseudo_id = e.user_pseudo_id AND p.session_id = e.session_id
        ) AS bought_later
    FROM item_entries e
    WHERE event_name IN ('view_promotion', 'select_promotion') AND entry.promotion_name IS NOT NULL
        AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
)
SELECT
    entry.promotion_name,
    count(DISTINCT visit) FILTER (event_name = 'view_promotion') AS view_visits,
    count(DISTINCT visit) FILTER (event_name = 'select_promotion') AS click_visits,
    count(DISTINCT visit) FILTER (event_name = 'select_promotion' AND bought_later)
        AS purchase_visits,
    click_visits / nullif(view_visits, 0) AS click_rate,
    purchase_visits / nullif(click_visits, 0) AS conversion_rate
FROM contacts
GROUP BY 1

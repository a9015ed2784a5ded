WITH latest AS (
    SELECT user_pseudo_id, session_id,
        max(hit_time) FILTER (event_name = 'view_item') AS last_view,
        max(hit_time) FILTER (event_name = 'purchase') AS last_purchase
    FROM visit_events
    GROUP BY ALL
), searched AS (
    SELECT *, (user_pseudo_id, session_id) AS visit,
        array_to_string([w FOR w IN string_split(lower(search_term), ' ') IF w <> ''], ' ') AS term
    FROM visit_events
    JOIN latest USING (user_pseudo_id, session_id)
    WHERE event_name = 'view_search_results'
)
SELECT
    term, count(DISTINCT (visit, hit_time)) AS searches, count(DISTINCT visit) AS visits,
    count(DISTINCT visit) FILTER (last_view >= hit_time) AS view_visits,
    count(DISTINCT visit) FILTER (last_purchase >= hit_time) AS purchase_visits,
    purchase_visits / visits AS conversion_rate
FROM searched
WHERE term <> ''
GROUP BY term

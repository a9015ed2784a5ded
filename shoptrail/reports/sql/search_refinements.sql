WITH entries AS (
    SELECT DISTINCT user_pseudo_id, session_id, hit_time,
        event_name <> 'view_search_results' AS is_product,
        if(is_product, NULL, regexp_replace(trim(lower(search_term), ' '), ' +', ' ', 'g')) AS term
    FROM visit_events
    WHERE event_name IN ('view_search_results', 'select_item', 'view_item')
),
followed AS (
    SELECT *, lead(term) OVER (
        PARTITION BY user_pseudo_id, session_id ORDER BY hit_time, is_product, term
    ) AS next_term
    FROM entries
    WHERE is_product OR term <> ''
)
SELECT
    term, next_term, count(*) AS refinements,
    count(DISTINCT (user_pseudo_id, session_id)) AS visits
FROM followed
WHERE term <> next_term
GROUP BY term, next_term

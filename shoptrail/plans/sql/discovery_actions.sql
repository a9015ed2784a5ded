-- The events of the period that are a discovery action.
SELECT
    user_pseudo_id, session_id, hit_time,
    CASE
        WHEN event_name = 'select_promotion' THEN 'clicked_promotion'
        WHEN event_name = 'view_search_results' THEN 'search'
        WHEN event_name <> 'session_start' OR title IS NULL THEN NULL
        WHEN contains(lower(title), 'quillmere store') THEN 'landPLP'
        WHEN contains(lower(url), 'quillmere+range') THEN 'landPDP'
    END AS disco_action
FROM flat_events
WHERE in_period AND disco_action IS NOT NULL

-- All events, with the first entry of each parameter that the queries look up.
SELECT
    *,
    make_timestamp(event_timestamp) AS hit_time,
    [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'][1] AS session_id,
    [p.value.string_value FOR p IN event_params IF p.key = 'page_title'][1] AS title,
    [p.value.string_value FOR p IN event_params IF p.key = 'page_location'][1] AS url,
    [p.value.string_value FOR p IN event_params IF p.key = 'page_referrer'][1] AS referrer,
    [p.value.string_value FOR p IN event_params IF p.key = 'search_term'][1] AS search_term,
    coalesce(len(items), 0) AS item_count,
    shard BETWEEN '20201101' AND '20210131' AS in_period
FROM web_events

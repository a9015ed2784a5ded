SELECT
    regexp_extract(referrer, '^[^?#]*') AS from_page, regexp_extract(url, '^[^?#]*') AS to_page,
    count(DISTINCT (user_pseudo_id, event_timestamp)) AS moves,
    moves / sum(moves) OVER (PARTITION BY from_page) AS share
FROM flat_events
WHERE event_name = 'page_view' AND from_page <> to_page
    AND starts_with(from_page, 'https://shop.quillmere.example/')
    AND starts_with(to_page, 'https://shop.quillmere.example/')
GROUP BY 1, 2

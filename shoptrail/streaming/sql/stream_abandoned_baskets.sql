WITH signals AS (
    SELECT * FROM flat_events
    WHERE event_name IN ('add_to_cart', 'purchase') AND user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id, hit_time AS added_at, min(list_min([i.item_id FOR i IN items])) AS sku
FROM signals a
WHERE event_name = 'add_to_cart'
    AND hit_time + INTERVAL 1 HOUR < (SELECT max(hit_time) FROM flat_events)
    AND NOT EXISTS (
        SELECT 1 FROM signals s
        WHERE s.user_pseudo_id = a.user_pseudo_id
            AND s.hit_time BETWEEN a.hit_time AND a.hit_time + INTERVAL 1 HOUR
            AND (s.event_name = 'purchase' OR s.hit_time > a.hit_time)
    )
GROUP BY ALL

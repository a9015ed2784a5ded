WITH facts AS (
    SELECT entry.promotion_name, event_name AS kind,
        EXISTS (
            SELECT 1 FROM promotion_flights f
            WHERE f.promotion_name = entry.promotion_name
                AND starts_at <= hit_time AND (ends_at IS NULL OR hit_time < ends_at)
        ) AS covered
    FROM item_entries
    WHERE event_name IN ('view_promotion', 'select_promotion') AND entry.promotion_name IS NOT NULL
    UNION ALL
    SELECT promotion_name, 'flight', NULL FROM promotion_flights
)
SELECT
    promotion_name, count(*) FILTER (kind = 'flight') AS flights,
    count(*) FILTER (kind = 'view_promotion' AND covered) AS views_inside,
    count(*) FILTER (kind = 'view_promotion' AND NOT covered) AS views_outside,
    count(*) FILTER (kind = 'select_promotion' AND covered) AS clicks_inside,
    count(*) FILTER (kind = 'select_promotion' AND NOT covered) AS clicks_outside
FROM facts
GROUP BY ALL

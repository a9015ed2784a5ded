WITH entries AS (
    SELECT user_pseudo_id, session_id, entry.item_id AS sku,
        count(*) OVER (PARTITION BY sku) AS viewers
    FROM item_entries
    WHERE event_name = 'view_item' AND sku NOT IN ('', '(not set)')
        AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    a.sku, row_number() OVER nearest::INT AS position, b.sku AS partner, count(*) AS shared_visits,
    count(*) / sqrt(a.viewers * b.viewers) AS similarity
FROM entries a
JOIN entries b USING (user_pseudo_id, session_id)
WHERE a.sku <> b.sku
GROUP BY a.sku, a.viewers, b.sku, b.viewers
WINDOW nearest AS (PARTITION BY a.sku ORDER BY count(*) * count(*) / b.viewers DESC, b.sku)
QUALIFY position <= 5

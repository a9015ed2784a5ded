WITH revisions AS (
    SELECT * FROM product_feed
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY item_id, updated_at)
), entries AS (
    SELECT entry.item_id, entry.price, hit_time FROM item_entries
)
SELECT
    e.item_id,
    CASE
        WHEN coalesce(e.item_id, '') IN ('', '(not set)') THEN 'missing_sku'
        WHEN e.item_id NOT IN (SELECT item_id FROM product_feed) THEN 'unknown'
        WHEN r.revision_id IS NULL THEN 'not_yet_listed'
        WHEN r.status = 'deleted' THEN 'deleted'
        WHEN e.price - r.list_price IS NULL THEN 'no_price'
        WHEN abs(e.price - r.list_price) > 0.005 THEN 'price_differs'
        ELSE 'ok'
    END AS finding,
    count(*) AS entries, min(hit_time) AS first_time, max(hit_time) AS last_time
FROM entries e
ASOF LEFT JOIN revisions r ON r.item_id = e.item_id AND r.updated_at <= e.hit_time
GROUP BY 1, 2

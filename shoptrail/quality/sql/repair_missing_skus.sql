WITH collected AS (
    SELECT entry.item_id, entry.item_name, count(*) AS entries,
        nullif(nullif(trim(lower(entry.item_id), ' '), ''), '(not set)') AS plain_id,
        nullif(nullif(trim(lower(entry.item_name), ' '), ''), '(not set)') AS plain_name
    FROM item_entries
    GROUP BY ALL
), matched AS (
    SELECT c.*,
        (SELECT list(DISTINCT p.item_id) FROM product_feed p
            WHERE p.item_id = c.item_id AND plain_id IS NOT NULL) AS same_id,
        (SELECT list(DISTINCT p.item_id) FROM product_feed p
            WHERE trim(lower(p.item_id), ' ') = plain_id) AS alike_id,
        (SELECT list(DISTINCT p.item_id) FROM product_feed p
            WHERE trim(lower(p.item_name), ' ') = plain_name AND plain_id IS NULL) AS alike_name
    FROM collected c
)
SELECT
    item_id, item_name, entries, len(coalesce(same_id, alike_id, alike_name, [])) AS candidates,
    if(candidates = 1, coalesce(same_id, alike_id, alike_name)[1], NULL) AS sku,
    CASE
        WHEN candidates = 0 THEN 'unresolved'
        WHEN candidates > 1 THEN 'ambiguous'
        WHEN same_id IS NOT NULL THEN 'listed'
        WHEN alike_id IS NOT NULL THEN 'respelled'
        ELSE 'named'
    END AS outcome
FROM matched

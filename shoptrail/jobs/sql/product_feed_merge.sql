SELECT item_id, revision_id, updated_at, item_name, category_path, list_price
FROM product_feed
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC, revision_id DESC) = 1
    AND status <> 'deleted'

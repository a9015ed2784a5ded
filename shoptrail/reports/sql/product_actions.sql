-- The funnel actions that name a real product.
SELECT * FROM funnel_actions WHERE sku NOT IN ('', '(not set)')

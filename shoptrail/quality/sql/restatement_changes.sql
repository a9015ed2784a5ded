WITH old AS (SELECT * FROM web_events SEMI JOIN restated_events USING (shard)),
new AS (SELECT * FROM merged_events WHERE exported_at IS NOT NULL),
old_content AS (
    SELECT shard, user_pseudo_id, event_timestamp, event_name, event_params, items FROM old
),
new_content AS (
    SELECT shard, user_pseudo_id, event_timestamp, event_name, event_params, items FROM new
),
came AS (FROM new_content EXCEPT ALL FROM old_content),
went AS (FROM old_content EXCEPT ALL FROM new_content)
SELECT
    s.shard,
    (SELECT count(*) FROM old WHERE shard = s.shard) AS events_before,
    (SELECT count(*) FROM new WHERE shard = s.shard) AS events_after,
    (SELECT count(*) FROM came WHERE shard = s.shard) AS added,
    (SELECT count(*) FROM went WHERE shard = s.shard) AS dropped,
    (SELECT sum(ecommerce.purchase_revenue) FROM old
        WHERE shard = s.shard AND event_name = 'purchase') AS revenue_before,
    (SELECT sum(ecommerce.purchase_revenue) FROM new
        WHERE shard = s.shard AND event_name = 'purchase') AS revenue_after
FROM (SELECT DISTINCT shard FROM restated_events) s

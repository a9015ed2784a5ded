SELECT
    shard, exported_at, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    sum(ecommerce.purchase_revenue) FILTER (event_name = 'purchase') AS revenue
FROM merged_events
GROUP BY ALL

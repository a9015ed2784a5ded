SELECT
    coalesce(t.disco_action, 'navigation') AS disco_action, count(*) AS orders,
    sum(o.revenue) AS revenue, sum(o.units)::BIGINT AS units, avg(o.revenue) AS average_order_value,
    sum(o.revenue) FILTER (o.units IS NOT NULL)
        / nullif(sum(o.units) FILTER (o.revenue IS NOT NULL), 0) AS revenue_per_unit
FROM clean_orders o
ASOF LEFT JOIN visit_touches t
    ON t.visitor = [o.user_pseudo_id] AND t.session_id = o.session_id AND t.hit_time <= o.order_time
GROUP BY 1

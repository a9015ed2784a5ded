SELECT table_name, row_count, actions AS volume, revenue FROM publish_report_tables
UNION ALL
SELECT 'sankey_daily', count(*), coalesce(sum(action_units), 0)::BIGINT, sum(revenue)
FROM sankey_daily_backfill
UNION ALL
SELECT 'daily_revenue', count(*), coalesce(sum(orders), 0)::BIGINT, sum(revenue)
FROM stream_order_revenue

SELECT
    day, sku, count(*) AS action_units, disco_action, from_variable, to_variable,
    category, region, city, source_medium, campaign_name,
    sum(items)::BIGINT AS units_sold, sum(revenue) AS revenue
FROM captioned_actions
GROUP BY ALL

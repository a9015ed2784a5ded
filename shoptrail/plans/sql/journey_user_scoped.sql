-- Within one visitor's session the numbers rise with time and label, so none are needed here.
WITH funnel AS (
    SELECT *, [user_pseudo_id] AS visitor FROM funnel_actions WHERE session_id IS NOT NULL
), effective AS (
    SELECT visitor, session_id, hit_time, list(disco_action) AS labels, max(disco_action) AS latest
    FROM (SELECT *, [user_pseudo_id] AS visitor FROM discovery_actions)
    SEMI JOIN funnel USING (visitor, session_id, hit_time)
    GROUP BY ALL
), labelled AS (
    SELECT f.*,
        unnest(if(e.hit_time = f.hit_time, labels, [coalesce(latest, 'navigation')])) AS disco_action
    FROM funnel f
    ASOF LEFT JOIN effective e
        ON e.visitor = f.visitor AND e.session_id = f.session_id AND e.hit_time <= f.hit_time
), traits AS (
    SELECT [user_pseudo_id] AS visitor, session_id,
        max(COLUMNS(['category', 'region', 'city', 'source_medium', 'campaign_name']))
    FROM event_rows
    GROUP BY ALL
), bought AS (
    SELECT [user_pseudo_id] AS visitor, session_id, item_id AS sku,
        sum(revenue) AS revenue, count(items) AS items
    FROM item_rows
    WHERE event_name = 'purchase'
    GROUP BY ALL
)
SELECT
    session_id, user_pseudo_id, hit_time, category, region, city, source_medium, campaign_name,
    disco_action, funnel_action,
    if(funnel_action = '1.impression', session_id, NULL) AS impressions,
    if(funnel_action = '2.click', session_id, NULL) AS clicks,
    if(funnel_action = '3.pdpView', session_id, NULL) AS pdpViews,
    if(funnel_action = '4.atw', session_id, NULL) AS atw,
    if(funnel_action = '5.atb', session_id, NULL) AS atb,
    if(funnel_action = '6.purchase', session_id, NULL) AS purchase,
    sku, revenue, items
FROM labelled
JOIN traits USING (visitor, session_id)
LEFT JOIN bought USING (visitor, session_id, sku)

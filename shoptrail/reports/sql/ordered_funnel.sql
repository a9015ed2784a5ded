WITH chains AS (
    SELECT
        arg_min(disco_action, hit_time) FILTER (funnel_action = '3.pdpView') AS label,
        min(hit_time) FILTER (funnel_action = '3.pdpView') AS viewed_at,
        list(hit_time) FILTER (funnel_action = '5.atb') AS additions,
        list(hit_time) FILTER (funnel_action = '6.purchase') AS purchases
    FROM journey_last_touch
    WHERE sku NOT IN ('', '(not set)')
    GROUP BY user_pseudo_id, session_id, sku
), followed AS (
    SELECT label,
        list_min([t FOR t IN additions IF t >= viewed_at]) AS added_at,
        list_max(purchases) >= added_at AS is_bought
    FROM chains
    WHERE viewed_at IS NOT NULL
)
SELECT
    label AS disco_action, count(*) AS viewed, count(added_at) AS added,
    count(*) FILTER (is_bought) AS bought, bought / viewed AS conversion_rate
FROM followed
GROUP BY label

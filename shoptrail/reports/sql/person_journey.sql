WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT user_pseudo_id, nullif(user_id, '') AS account
    FROM web_events
    WHERE user_pseudo_id IS NOT NULL
), reached AS (
    SELECT user_pseudo_id, user_pseudo_id AS other FROM sign_ins
    UNION
    SELECT r.user_pseudo_id, b.user_pseudo_id
    FROM reached r JOIN sign_ins a ON a.user_pseudo_id = r.other JOIN sign_ins b USING (account)
), persons AS (
    SELECT user_pseudo_id, min(other) AS person_id FROM reached GROUP BY ALL
), person_touches AS (
    SELECT DISTINCT person_id, user_pseudo_id AS browser, hit_time, disco_action
    FROM discovery_actions JOIN persons USING (user_pseudo_id)
), paired AS (
    SELECT transaction_id, user_pseudo_id, order_time, p.person_id, o.revenue AS amount, browser,
        coalesce(t.disco_action, 'navigation') AS disco_action,
        row_number() OVER (of_order ORDER BY hit_time, t.disco_action) AS place,
        count(*) OVER of_order AS places
    FROM clean_orders o
    LEFT JOIN persons p USING (user_pseudo_id)
    LEFT JOIN person_touches t
        ON t.person_id = p.person_id
        AND hit_time BETWEEN order_time - INTERVAL 720 HOURS AND order_time
    WINDOW of_order AS (PARTITION BY transaction_id, user_pseudo_id, order_time)
)
SELECT
    transaction_id, user_pseudo_id, order_time, person_id, disco_action,
    count(browser) AS touches, count(*) FILTER (browser <> user_pseudo_id) AS other_browser_touches,
    count(*) / max(places) AS credit, credit * max(amount) AS revenue,
    bool_or(place = 1) AS first_touch, bool_or(place = places) AS last_touch
FROM paired
GROUP BY transaction_id, user_pseudo_id, order_time, person_id, disco_action

WITH purchases AS (
    SELECT [user_pseudo_id] AS visitor, session_id,
        min(hit_time) AS bought_at, arg_min(disco_action, hit_time) AS label
    FROM journey_last_touch
    WHERE funnel_action = '6.purchase'
    GROUP BY ALL
), beginnings AS (
    SELECT [user_pseudo_id] AS visitor, session_id, min(hit_time) AS began
    FROM action_log
    GROUP BY ALL
), spread AS (
    SELECT label, count(*) AS visits,
        list_sort(list((epoch_us(bought_at) - epoch_us(began)) / 1e6)) AS seconds
    FROM purchases
    JOIN beginnings USING (visitor, session_id)
    GROUP BY label
)
SELECT
    label AS disco_action, visits, list_avg(seconds) AS mean_seconds,
    seconds[(visits + 1) // 2] AS p50_seconds, seconds[(9 * visits + 9) // 10] AS p90_seconds,
    seconds[visits] AS max_seconds
FROM spread

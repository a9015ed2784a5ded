WITH actions AS (
    SELECT user_pseudo_id, first_discovery, funnel_action,
        date_trunc('week', hit_time)::DATE AS monday,
        min(monday) OVER (PARTITION BY user_pseudo_id) AS cohort_week
    FROM action_log
    JOIN user_discovery_profile USING (user_pseudo_id)
), sizes AS (
    SELECT cohort_week, first_discovery, count(DISTINCT user_pseudo_id) AS cohort_users
    FROM actions
    GROUP BY ALL
)
SELECT
    cohort_week, first_discovery, ((monday - cohort_week) // 7)::INT AS weeks_later, cohort_users,
    count(DISTINCT user_pseudo_id) AS active_users,
    count(DISTINCT user_pseudo_id) FILTER (funnel_action = '6.purchase') AS buyers,
    active_users / cohort_users AS return_rate
FROM actions
JOIN sizes USING (cohort_week, first_discovery)
GROUP BY 1, 2, 3, 4

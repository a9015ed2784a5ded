SELECT
    disco_action, count(*) AS actions,
    count(DISTINCT session_id) AS sessions, count(DISTINCT user_pseudo_id) AS users,
    count(*) / sum(count(*)) OVER () AS action_share,
    rank() OVER (ORDER BY count(*) DESC) AS volume_rank
FROM journey_table
GROUP BY disco_action

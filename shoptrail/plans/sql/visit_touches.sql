-- The discovery action that counts at each instant of a visit. Lists compare null as a value.
SELECT [user_pseudo_id] AS visitor, session_id, hit_time, max(disco_action) AS disco_action
FROM discovery_actions
GROUP BY ALL

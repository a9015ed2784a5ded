SELECT *, '' AS funnel_action, '' AS sku FROM discovery_actions
UNION ALL BY NAME
SELECT *, '' AS disco_action FROM funnel_actions

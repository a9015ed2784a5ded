SELECT session_id, max(COLUMNS(['category', 'region', 'city', 'source_medium', 'campaign_name']))
FROM event_rows
GROUP BY session_id

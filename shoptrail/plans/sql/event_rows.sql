SELECT
    event_date, hit_time AS event_timestamp, user_pseudo_id,
    device.category, geo.region, geo.city, session_id,
    if(event_name = 'session_start', lower(title), NULL) AS page_title,
    if(event_name = 'session_start', lower(url), NULL) AS page_location,
    event_name,
    traffic_source.source || traffic_source.medium AS source_medium,
    traffic_source.name AS campaign_name
FROM flat_events
WHERE in_period

-- events: merged_events
SELECT * FROM journey_table

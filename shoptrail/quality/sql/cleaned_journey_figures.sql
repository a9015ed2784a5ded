-- events: cleaned_events
SELECT * FROM journey_figures

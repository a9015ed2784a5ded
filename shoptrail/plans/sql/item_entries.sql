-- One row per entry of any event's items.
SELECT *, unnest(items) AS entry FROM flat_events

SELECT * FROM journey_table

WITH numbered AS (
    SELECT event_name, event_params, row_number() OVER () AS event,
        count(*) OVER (PARTITION BY event_name) AS of_name
    FROM web_events
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY event, p.key) AS copies
    FROM (SELECT event_name, event, of_name, unnest(event_params) AS p FROM numbered)
)
SELECT
    event_name, p.key AS param_key, count(DISTINCT event) AS events,
    count(DISTINCT event) FILTER (copies > 1) AS repeated_events, events / of_name AS coverage,
    count(p.value.string_value) AS string_values, count(p.value.int_value) AS int_values,
    count(p.value.double_value) AS double_values,
    count(*) FILTER (
        p.value.string_value IS NULL AND p.value.int_value IS NULL AND p.value.double_value IS NULL
    ) AS empty_values,
    count(DISTINCT p.value.string_value) AS distinct_strings
FROM entries
GROUP BY 1, 2, of_name

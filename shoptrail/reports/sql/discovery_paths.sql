WITH merged AS (
    SELECT is_buyer, [m FOR m, i IN touches IF i = 1 OR m <> touches[i - 1]] AS methods
    FROM visitor_touches
)
SELECT
    if(len(methods) = 0, 'navigation', array_to_string(methods[-5:], ' > ')) AS path,
    count(*) AS users, count(*) FILTER (is_buyer) AS buyers, buyers / users AS conversion_rate
FROM merged
GROUP BY 1

-- The journey rows under the captions of the Sankey diagram.
SELECT
    j.* EXCLUDE (disco_action), hit_time::DATE AS day, caption AS disco_action,
    caption || ' ' || funnel_action[3:] AS from_variable,
    caption || ' ' || MAP {'3.pdpView': 'atb', '5.atb': 'purchase'}[funnel_action] AS to_variable
FROM journey_table j
JOIN (VALUES
    ('clicked_promotion', 'Clicked promotion'),
    ('landPDP', 'Landed on PDP'),
    ('landPLP', 'Landed on PLP'),
    ('search', 'Search'),
    ('navigation', 'Navigation')
) AS captions(disco_action, caption) USING (disco_action)

-- The funnel step that each item of an event stands for.
SELECT * FROM (VALUES
    ('view_item_list', '1.impression'),
    ('view_promotion', '1.impression'),
    ('select_item', '2.click'),
    ('view_item', '3.pdpView'),
    ('add_to_wishlist', '4.atw'),
    ('add_to_cart', '5.atb'),
    ('purchase', '6.purchase')
) AS steps(event_name, funnel_action)

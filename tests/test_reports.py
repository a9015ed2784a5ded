"""Test each report on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from shoptrail import Settings
from shoptrail.functions.times import DAY, SECOND, WEEK
from shoptrail.reports.queries import campaign_promotion_audit
from shoptrail.settings import HOME_PAGE
from tests.builders import (
    BASE_TIME_MICROS,
    PRODUCT_URL,
    make_event,
    make_landing,
    make_revision,
    write_data_dir,
)
from tests.results import assert_rows_equal

MONDAY = date(2020, 11, 30)
NEXT_MONDAY = date(2020, 12, 7)
UNKNOWN = "(unknown)"
PROMOTION = "clicked_promotion"


def make_search(time: int, term: str | None = None, **options) -> dict:
    return make_event(
        "view_search_results", time, params={"search_term": term}, **options
    )


def order(
    time: int,
    transaction_id: str | None,
    revenue: float | None,
    *skus,
    units=None,
    **options
) -> dict:
    order_fields = {
        "transaction_id": transaction_id,
        "purchase_revenue": revenue,
        "total_item_quantity": units,
    }
    return make_event("purchase", time, *skus, **order_fields, **options)


# Session 1 searches and purchases. Session 2 searches a week later and views a product twice.
# Session 3 has no user ID, and its search matches no item event, so it is attributed to navigation.
SHOP_EVENTS = [
    make_search(0, geo={"region": "north"}),
    make_event("view_item_list", 0, "A", "B"),
    make_event("select_item", 1, "A"),
    make_event("view_item", 2, "A"),
    make_event("add_to_cart", 3, "A"),
    order(4, "t1", 30.0, "A", "B", units=2),
    make_search(WEEK, user="u2", session=2),
    *[make_event("view_item", WEEK, "A", user="u2", session=2)] * 2,
    make_search(0, user=None, session=3),
    make_event("add_to_wishlist", 1, None, user=None, session=3),
    order(2, "t2", None, "A", user=None, session=3),
]
CATALOGUE = [
    make_revision(1, "A", category_path="Home/Lamps/Desk"),
    make_revision(2, "B", category_path="Home/"),
]

EXPECTED_SHOP_REPORTS = {
    "discovery_volume": [
        ("search", 9, 2, 2, 9 / 11, 1),
        ("navigation", 2, 1, 0, 2 / 11, 2),
    ],
    "discovery_funnel": [
        ("search", 1, 1, 2, 0, 1, 1),
        ("navigation", 0, 0, 0, 1, 0, 1),
    ],
    "discovery_conversion": [
        ("search", 2, 1, 0.5, 1),
        ("navigation", 0, 1, None, None),
    ],
    "discovery_revenue_per_unit": [
        ("search", 60.0, 2, 1, 30.0, 60.0),
        ("navigation", None, 0, 1, None, None),
    ],
    "discovery_weekly_trend": [
        (MONDAY, "search", 1, 1, 1.0, None, 1),
        (NEXT_MONDAY, "search", 1, 0, 0.0, 1.0, 1),
        (MONDAY, "navigation", 0, 1, None, None, 1),
    ],
    "product_funnel": [
        ("A", "search", 1, 1, 2, 0, 1, 1, 0.5),
        ("B", "search", 1, 0, 0, 0, 0, 1, None),
        ("A", "navigation", 0, 0, 0, 0, 0, 1, None),
    ],
    "category_funnel": [
        ("search", "Home", None, 9, 2, 1, 1, 0.5),
        ("search", "Home", "Lamps", 7, 2, 1, 1, 0.5),
        ("search", "Home", UNKNOWN, 2, 0, 0, 1, None),
        ("navigation", "Home", None, 1, 0, 0, 1, None),
        ("navigation", "Home", "Lamps", 1, 0, 0, 1, None),
        ("navigation", UNKNOWN, None, 1, 0, 0, 0, None),
        ("navigation", UNKNOWN, UNKNOWN, 1, 0, 0, 0, None),
    ],
    "top_products_by_discovery": [
        ("search", 1, "A", 1, 0.5),
        ("search", 2, "B", 1, 1.0),
        ("navigation", 1, "A", 1, 0.5),
    ],
    "attribution_rule_comparison": [
        ("1.impression", "search", "search", 2, 1, 1.0),
        ("2.click", "search", "search", 1, 1, 1.0),
        ("3.pdpView", "search", "search", 3, 2, 1.0),
        ("5.atb", "search", "search", 1, 1, 1.0),
        ("6.purchase", "search", "search", 2, 1, 1.0),
        ("4.atw", "navigation", "search", 1, 1, 1.0),
        ("6.purchase", "navigation", "search", 1, 1, 1.0),
    ],
    "order_revenue_by_discovery": [("search", 2, 30.0, 2, 30.0, 15.0)],
    "cross_sell_pairs": [("A", 1, "B", 1, 0.5, 1.0), ("B", 1, "A", 1, 1.0, 1.0)],
}


@pytest.mark.parametrize("name", EXPECTED_SHOP_REPORTS)
def test_reports_match_expected_rows_for_three_sessions(answer, name):
    assert_rows_equal(
        answer(name, SHOP_EVENTS, product_feed=CATALOGUE), EXPECTED_SHOP_REPORTS[name]
    )


def test_dashboard_cube_distinguishes_subtotals_from_nulls_and_reconciles(answer):
    cube = answer("dashboard_cube", SHOP_EVENTS)
    assert_rows_equal(
        cube.groupBy("rolled_up").sum("actions"),
        [(grouping_id, 11) for grouping_id in range(16)],
    )
    assert_rows_equal(
        cube.filter("rolled_up IN (7, 13, 15)").drop("category", "source_medium"),
        [
            (7, "search", None, 9, 2, 2, 1, 1),
            (7, "navigation", None, 2, 1, 0, 0, 1),
            (13, None, "north", 7, 1, 1, 1, 1),
            (13, None, None, 4, 2, 1, 0, 1),
            (15, None, None, 11, 3, 2, 1, 2),
        ],
    )


def test_similar_products_counts_each_visit_once(answer):
    skus_by_session = {1: "AAB", 2: "AB", 3: "AC", 4: "A"}
    events = [
        make_event("view_item", 0, *skus, session=session)
        for session, skus in skus_by_session.items()
    ]
    assert_rows_equal(
        answer("similar_products", events),
        [
            ("A", 1, "B", 2, 0.5**0.5),
            ("A", 2, "C", 1, 0.5),
            ("B", 1, "A", 2, 0.5**0.5),
            ("C", 1, "A", 1, 0.5),
        ],
    )


def test_saved_item_outcomes_uses_inclusive_one_week_window(answer):
    events = [
        make_event("add_to_cart", 1, "A", "B", "C"),
        make_event("add_to_cart", 9, "C"),
        make_event("add_to_wishlist", 2, "A"),
        make_event("purchase", 1, "A"),
        make_event("purchase", WEEK + 1, "B", session=2),
        make_event("purchase", WEEK + 2, "C", session=2),
    ]
    assert_rows_equal(
        answer("saved_item_outcomes", events),
        [
            ("A", "5.atb", 1, 1, 0, 0),
            ("B", "5.atb", 1, 0, 1, 0),
            ("C", "5.atb", 1, 0, 0, 1),
            ("A", "4.atw", 1, 0, 0, 1),
        ],
    )


def test_landing_channel_drivers_counts_session_under_each_landing_type(answer):
    paid_source = {"name": "fall", "source": "ads", "medium": "cpc"}
    events = [
        make_landing(0, traffic_source=paid_source),
        make_landing(1, "Lamp", PRODUCT_URL),
        make_landing(0, session=2),
    ]
    assert_rows_equal(
        answer("landing_channel_drivers", [*events, make_event("purchase", 2, "A")]),
        [
            ("landPLP", "adscpc", "fall", 1, 1, 0.5, 1.0),
            ("landPLP", None, None, 1, 0, 0.5, 0.0),
            ("landPDP", "adscpc", "fall", 1, 1, 1.0, 1.0),
        ],
    )


def test_landing_page_performance_ignores_duplicates(answer):
    buyer_events = [
        make_landing(0, url=HOME_PAGE + "?a#b"),
        make_landing(5, url=PRODUCT_URL),
    ]
    buyer_events += [
        make_event("page_view", 1),
        make_event("page_view", 2),
        order(3, "t", 5.0),
        order(3, "t", 7.0),
    ]
    bounce_events = [
        make_landing(0, session=2),
        *[make_event("page_view", 1, session=2)] * 2,
    ]
    assert_rows_equal(
        answer("landing_page_performance", buyer_events + bounce_events),
        [(HOME_PAGE, 2, 1, 1, 7.0, 0.5)],
    )


def make_promoted_view(campaign: str | None, **options) -> list[dict]:
    click = make_event(
        "select_promotion", 0, traffic_source={"name": campaign}, **options
    )
    return [click, make_event("view_item", 0, "A", **options)]


def test_campaign_promotion_audit_compares_with_overall_rate(answer):
    events = [
        *make_promoted_view("fall"),
        make_event("purchase", 1, "A"),
        *make_promoted_view(None, session=2),
    ]
    assert_rows_equal(
        answer("campaign_promotion_audit", events),
        [("fall", 1, 1, 1, 1.0, 0.5, False), (None, 1, 1, 0, 0.0, 0.5, True)],
    )


def test_session_id_in_two_campaigns_counts_once_in_overall_rate(spark, tmp_path):
    events = [
        *make_promoted_view("fall"),
        make_event("purchase", 1, "A"),
        *make_promoted_view("sale", user="u2"),
    ]
    data_dir = write_data_dir(tmp_path, web_events=events)
    audit = campaign_promotion_audit(spark, data_dir, Settings(user_scoped=True))
    assert_rows_equal(audit.select("overall_rate"), [(1.0,), (1.0,)])


def test_promotion_performance_counts_purchases_at_or_after_click(answer):
    sale = [{"promotion_name": "Sale"}]
    gifts = [{"promotion_name": "Gifts"}]
    events = [
        make_event("view_promotion", 0, items=sale, session=session)
        for session in (1, 1, 2)
    ]
    events += [
        make_event("select_promotion", 5, items=sale),
        make_event("select_promotion", 6, items=gifts),
    ]
    assert_rows_equal(
        answer("promotion_performance", [*events, make_event("purchase", 5)]),
        [("Sale", 2, 1, 1, 0.5, 1.0), ("Gifts", 0, 1, 0, None, 0.0)],
    )


def test_search_term_performance_normalizes_case_and_whitespace(answer):
    events = [
        make_search(1, " Desk  LAMP"),
        make_search(2, "desk lamp"),
        make_search(3, " "),
        make_search(4, "ÉTÉ"),
    ]
    events += [
        make_event("view_item", 1),
        make_event("purchase", 3),
        make_search(0, "desk lamp", session=2),
    ]
    assert_rows_equal(
        answer("search_term_performance", events),
        [("desk lamp", 3, 2, 1, 1, 0.5), ("été", 1, 1, 0, 0, 0.0)],
    )


def test_search_refinements_end_at_product_interaction(answer):
    events = [
        make_search(1, "lmap"),
        make_search(2, "Lamp"),
        make_event("select_item", 3),
        make_search(4, "rug"),
    ]
    events += [
        make_search(5, "RUG"),
        make_search(1, "lmap", session=2),
        make_search(2, "lamp", session=2),
    ]
    assert_rows_equal(answer("search_refinements", events), [("lmap", "lamp", 2, 2)])


def test_page_transitions_excludes_external_referrers(answer):
    def make_transition(time: int, referrer: str, location: str) -> dict:
        return make_event(
            "page_view",
            time,
            params={"page_referrer": referrer, "page_location": location},
        )

    cart_url = HOME_PAGE + "cart"
    events = [
        make_transition(time, HOME_PAGE + "?q", PRODUCT_URL) for time in (1, 1, 2)
    ]
    events += [
        make_transition(3, HOME_PAGE, cart_url),
        make_transition(4, cart_url, cart_url + "#top"),
        make_transition(5, "https://x.example/", cart_url),
    ]
    assert_rows_equal(
        answer("page_transitions", events),
        [(HOME_PAGE, PRODUCT_URL, 2, 2 / 3), (HOME_PAGE, cart_url, 1, 1 / 3)],
    )


def test_list_position_clicks_are_attributed_to_latest_impression(answer):
    events = [
        make_event("view_item_list", 0, "A", "B"),
        make_event("view_item_list", 2, "B", "A"),
    ]
    events += [
        make_event("select_item", 3, "A"),
        make_event("select_item", 3, "A", session=2),
    ]
    assert_rows_equal(
        answer("list_position_clicks", events),
        [(None, 1, 2, 0, 0.0), (None, 2, 2, 1, 0.5)],
    )


def test_sankey_observed_flows_collapses_consecutive_duplicates_and_appends_exit(
    answer,
):
    events = [
        make_event("view_item", 0, "A"),
        make_event("view_item", 1, "B"),
        make_search(2),
    ]
    events += [
        make_event("add_to_cart", 3, "A"),
        make_event("view_item", 0, "A", session=2),
    ]
    assert_rows_equal(
        answer("sankey_observed_flows", events),
        [
            ("navigation 3.pdpView", "search 5.atb", 1, 1, 0.5),
            ("navigation 3.pdpView", "exit", 1, 1, 0.5),
            ("search 5.atb", "exit", 1, 1, 1.0),
        ],
    )


def test_ordered_funnel_requires_steps_in_order(answer):
    events = [
        make_search(0),
        make_event("add_to_cart", 1, "C"),
        make_event("view_item", 2, "A", "B", "C", ""),
    ]
    events += [
        make_event("add_to_cart", 2, "A"),
        make_event("purchase", 2, *"ABC"),
        make_event("add_to_cart", 3, "B"),
    ]
    assert_rows_equal(answer("ordered_funnel", events), [("search", 3, 2, 1, 1 / 3)])


def test_checkout_dropoff_requires_steps_in_order(answer):
    steps = {"a": "add_to_cart", "b": "begin_checkout", "p": "purchase"}
    events = [
        make_event(steps[step], time, session=session, device={"category": "mobile"})
        for session, path in enumerate(["abp", "apb", "bap", "bp"])
        for time, step in enumerate(path)
    ]
    assert_rows_equal(answer("checkout_dropoff", events), [("mobile", 3, 2, 1, 0.5)])


def test_time_to_purchase_computes_percentiles_without_interpolation(answer):
    delays = dict(enumerate([0, 1, 2, 9]))
    events = [make_search(0, session=session) for session in delays]
    events += [
        make_event("purchase", delay * SECOND, "A", session=session)
        for session, delay in delays.items()
    ]
    events.append(make_event("purchase", DAY, "A", session=0))
    assert_rows_equal(
        answer("time_to_purchase", events), [("search", 4, 3.0, 1.0, 9.0, 9.0)]
    )


# Visitor u1 lands and searches at the same timestamp, searches again, and purchases two weeks
# later. Visitor u2 has only a product view, and u3 has only a landing event.
VISITOR_EVENTS = [
    make_landing(0),
    *[make_search(0), make_search(1)] * 2,
    make_event("purchase", 2 * WEEK, "A", "B", session=2),
    make_event("select_promotion", 2 * WEEK + 1, session=None),
    make_event("view_item", 5, "A", user="u2"),
    make_landing(7, user="u3"),
]
EXPECTED_VISITOR_REPORTS = {
    "user_discovery_profile": [
        ("u1", 1, 0, 1, 2, "search", "landPLP", 2, 1, BASE_TIME_MICROS + 2 * WEEK + 1),
        ("u2", 0, 0, 0, 0, "navigation", "navigation", 1, 0, BASE_TIME_MICROS + 5),
        ("u3", 1, 0, 0, 0, "landPLP", "landPLP", 1, 0, BASE_TIME_MICROS + 7),
    ],
    "discovery_cohort_returns": [
        (MONDAY, "landPLP", 0, 2, 2, 0, 1.0),
        (MONDAY, "landPLP", 2, 2, 1, 1, 0.5),
        (MONDAY, "navigation", 0, 1, 1, 0, 1.0),
    ],
    "discovery_paths": [
        ("landPLP > search", 1, 1, 1.0),
        ("navigation", 1, 0, 0.0),
        ("landPLP", 1, 0, 0.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_VISITOR_REPORTS)
def test_reports_match_expected_rows_for_three_visitors(answer, name):
    assert_rows_equal(answer(name, VISITOR_EVENTS), EXPECTED_VISITOR_REPORTS[name])


def test_multi_touch_attribution_under_all_four_models(answer):
    events = [
        make_event("select_promotion", -1),
        make_landing(23 * DAY, session=2),
        *[make_search(30 * DAY)] * 2,
    ]
    events += [order(30 * DAY, "t1", 90.0), order(0, "t2", None, user=None)]
    assert_rows_equal(
        answer("multi_touch_attribution", events),
        [
            ("first", "landPLP", 1.0, 90.0),
            ("last", "search", 1.0, 90.0),
            ("linear", "landPLP", 0.5, 45.0),
            ("linear", "search", 0.5, 45.0),
            ("time_decay", "landPLP", 1 / 3, 30.0),
            ("time_decay", "search", 2 / 3, 60.0),
            *(
                (model, "navigation", 1.0, 0.0)
                for model in ("first", "last", "linear", "time_decay")
            ),
        ],
    )


def test_person_journey_counts_cross_device_touchpoints_in_30_day_lookback(answer):
    events = [
        make_landing(0, user="phone", user_id="ann"),
        make_event("select_promotion", -1, user="phone"),
    ]
    events += [
        make_search(5, user=user) for user in ("phone", "phone", "u1", "stranger")
    ]
    events += [
        order(30 * DAY, "t1", 90.0, user_id="ann"),
        order(0, "t2", None, user=None),
    ]
    assert_rows_equal(
        answer("person_journey", events).drop("order_time"),
        [
            ("t1", "u1", "phone", "landPLP", 1, 1, 1 / 3, 30.0, True, False),
            ("t1", "u1", "phone", "search", 2, 1, 2 / 3, 60.0, False, True),
            ("t2", None, None, "navigation", 0, 0, 1.0, None, True, True),
        ],
    )

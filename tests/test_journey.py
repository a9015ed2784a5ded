"""Test the journey and Sankey tables on synthetic sessions with hand-computed results."""

import pytest

from shoptrail import Settings, ShardRange, build_journey
from shoptrail.functions.times import DAY
from shoptrail.plans.actions import get_discovery_actions, flatten_events, build_hits
from shoptrail.plans.last_touch import last_touch_journey
from shoptrail.sources.scratch import staged
from shoptrail.vocabulary import STEP_COLUMNS
from tests.builders import (
    BASE_TIME_MICROS,
    PRODUCT_URL,
    to_dataframe,
    make_event,
    make_landing,
    param,
)
from tests.results import assert_rows_equal, collect_dicts

PLAIN, SECOND, TIED, SHARED, NUMBERED, MOVING, UNMATCHED, BUYING, LONG, OUTRANKED = (
    range(1, 11)
)


def make_visit(user: str, session_id: int | None, *events: dict) -> list[dict]:
    """Return copies of the events assigned to the given visitor and session."""
    session_params = [] if session_id is None else [param("ga_session_id", session_id)]
    return [
        event
        | {
            "user_pseudo_id": user,
            "event_params": session_params + event["event_params"][1:],
        }
        for event in events
    ]


def make_search(time: int) -> dict:
    return make_event("view_search_results", time)


def page_view(
    time: int, category: str, region: str | None, city: str | None, **source
) -> dict:
    geo = {"region": region, "city": city}
    return make_event(
        "page_view", time, device={"category": category}, geo=geo, traffic_source=source
    )


EVENTS = [
    *make_visit(
        "ann",
        PLAIN,
        make_landing(10),
        make_event("view_item", 10, "A"),
        make_search(20),
        make_event("view_item", 30, "B"),
        make_event("select_promotion", 40),
        make_event("view_item_list", 40, "A", "B"),
        make_event("add_to_cart", 50, "A"),
        make_event(
            "purchase", 60, "A", "B", purchase_revenue=30.0, total_item_quantity=5
        ),
    ),
    *make_visit(
        "ann",
        SECOND,
        make_event("view_item", 70, "A"),
        make_search(80),
        make_event("select_item", 80, "A"),
    ),
    *make_visit(
        "bo", TIED, make_landing(10), make_search(10), make_event("view_item", 10, "A")
    ),
    *make_visit("bo", TIED, make_event("add_to_cart", 20, "A")),
    *make_visit("cy", SHARED, make_landing(10), make_event("view_item", 10, "A")),
    *make_visit("di", SHARED, make_search(10)),
    *make_visit("ed", None, make_search(10), make_event("select_item", 20, "A")),
    *make_visit("ed", NUMBERED, make_landing(20), make_event("select_item", 20, "A")),
    *make_visit(
        "flo",
        MOVING,
        page_view(1, "desktop", "R1", None, source="mail", medium="cpc"),
        page_view(DAY, "mobile", None, "C1", source="zine", name="spring"),
        page_view(2 * DAY, "desktop", "R2", "C0"),
        make_event("view_promotion", 5, "A"),
    ),
    *make_visit(
        "gus",
        UNMATCHED,
        make_search(10),
        make_event("view_item", 10),
        make_event("view_item", 11, "A"),
    ),
    *make_visit(
        "hal",
        BUYING,
        make_event("purchase", 10, "A", "B", None, purchase_revenue=10.0),
        make_event("purchase", 20, "A", purchase_revenue=5.0, total_item_quantity=3),
    ),
    *make_visit(
        "ivy",
        LONG,
        make_search(0),
        make_event("view_item", 0, "A"),
        make_event("purchase", 40 * DAY, "A"),
    ),
    *make_visit(
        "jo",
        OUTRANKED,
        make_search(1),
        make_search(10),
        make_event("view_item", 10, "A"),
    ),
    *make_visit(
        "kit",
        OUTRANKED,
        make_landing(20),
        make_event("view_item", 20, "B"),
        make_event("view_item", 30, "C"),
    ),
]


@pytest.fixture(scope="module")
def events(spark):
    return to_dataframe(spark, EVENTS)


@pytest.fixture(scope="module")
def journey(events):
    return staged(build_journey(events))


def select_session_rows(df, session_id: int, *columns: str):
    time_offset_expr = f"unix_micros(hit_time) - {BASE_TIME_MICROS}"
    return df.filter(df.session_id == session_id).selectExpr(time_offset_expr, *columns)


def test_labels_are_forward_filled_and_revenue_is_joined_to_every_product_row(journey):
    assert_rows_equal(
        select_session_rows(
            journey, PLAIN, "funnel_action", "sku", "disco_action", "revenue", "items"
        ),
        [
            (10, "3.pdpView", "A", "landPLP", 30.0, 1),
            (30, "3.pdpView", "B", "landPLP", 30.0, 1),
            (40, "1.impression", "A", "clicked_promotion", 30.0, 1),
            (40, "1.impression", "B", "clicked_promotion", 30.0, 1),
            (50, "5.atb", "A", "clicked_promotion", 30.0, 1),
            (60, "6.purchase", "A", "clicked_promotion", 30.0, 1),
            (60, "6.purchase", "B", "clicked_promotion", 30.0, 1),
        ],
    )


@pytest.mark.parametrize(
    ("session", "expected"),
    [
        pytest.param(
            SECOND, [(70, "navigation"), (80, "search")], id="sessions start afresh"
        ),
        pytest.param(
            TIED, [(10, "landPLP"), (10, "search"), (20, "search")], id="ties multiply"
        ),
        pytest.param(
            SHARED, [(10, "landPLP"), (10, "search")] * 2, id="equal numbers multiply"
        ),
        pytest.param(
            NUMBERED, [(20, "landPLP")], id="actions without a session are dropped"
        ),
        pytest.param(UNMATCHED, [(11, "navigation")], id="a match needs an item"),
        pytest.param(
            LONG, [(0, "search"), (40 * DAY, "search")], id="labels outlast long pauses"
        ),
        pytest.param(
            OUTRANKED,
            [(10, "search"), (20, "landPLP"), (20, "search"), (30, "search")],
            id="the largest number is inherited, not the latest",
        ),
    ],
)
def test_attribution(journey, session, expected):
    assert_rows_equal(select_session_rows(journey, session, "disco_action"), expected)


def test_session_attributes_are_per_column_maxima_across_days(journey):
    attribute_columns = ("category", "region", "city", "source_medium", "campaign_name")
    expected = [(5, "mobile", "R2", "C1", "mailcpc", "spring")]
    assert_rows_equal(
        select_session_rows(journey, MOVING, *attribute_columns), expected
    )


def test_items_counts_non_null_quantities_and_null_sku_has_null_totals(journey):
    assert_rows_equal(
        select_session_rows(journey, BUYING, "sku", "revenue", "items"),
        [
            (10, "A", 15.0, 1),
            (10, "B", 10.0, 0),
            (10, None, None, None),
            (20, "A", 15.0, 1),
        ],
    )


def test_only_matching_step_column_contains_session_id(journey):
    for row in collect_dicts(journey):
        non_null_steps = {
            name: row[name] for name in STEP_COLUMNS.values() if row[name] is not None
        }
        assert non_null_steps == {STEP_COLUMNS[row["funnel_action"]]: row["session_id"]}


def test_user_scoping_affects_only_shared_session_ids(events, journey):
    user_scoped_df = staged(build_journey(events, Settings(user_scoped=True)))
    assert_rows_equal(
        select_session_rows(user_scoped_df, SHARED, "disco_action"), [(10, "landPLP")]
    )
    diff_df = user_scoped_df.exceptAll(journey).union(journey.exceptAll(user_scoped_df))
    assert {row["session_id"] for row in collect_dicts(diff_df)} == {SHARED, OUTRANKED}


def test_last_touch_needs_no_timestamp_match_and_does_not_duplicate_rows(events):
    journey_df = staged(last_touch_journey(build_hits(events)))
    assert_rows_equal(
        select_session_rows(journey_df, UNMATCHED, "disco_action"), [(11, "search")]
    )
    assert_rows_equal(
        select_session_rows(journey_df, TIED, "disco_action"),
        [(10, "search"), (20, "search")],
    )
    assert_rows_equal(
        select_session_rows(journey_df, SHARED, "disco_action"), [(10, "landPLP")]
    )


@pytest.mark.parametrize(
    ("row", "settings", "method"),
    [
        (make_landing(0, url=PRODUCT_URL), Settings(), "landPLP"),
        (make_landing(0, "Lamp", PRODUCT_URL), Settings(), "landPDP"),
        (make_landing(0, None, PRODUCT_URL), Settings(), None),
        (make_landing(0, "Lamp", "/quillmere-range/lamp"), Settings(), None),
        (make_landing(0) | {"event_name": "page_view"}, Settings(), None),
        (make_landing(0, "All Lamps"), Settings(listing_title="ALL"), "landPLP"),
        (make_landing(0, "Lamp", "/p/100%"), Settings(product_url="0%"), "landPDP"),
        (make_landing(0, "Lamp", "/p/1001"), Settings(product_url="0%"), None),
    ],
)
def test_landing_page_classification(spark, row, settings, method):
    actions = collect_dicts(
        get_discovery_actions(build_hits(to_dataframe(spark, [row]), settings))
    )
    assert [action["disco_action"] for action in actions] == (
        [method] if method else []
    )


def test_hits_are_filtered_by_shard_range(spark):
    shards = ["20201031", "20201101", "20210131", "20210201", "intraday_20201215"]
    events = to_dataframe(
        spark, [make_event("scroll", 0, shard=shard) for shard in shards]
    )
    assert_rows_equal(
        build_hits(events).select("shard"), [("20201101",), ("20210131",)]
    )
    february_settings = Settings(ShardRange("20210201", "20210228"))
    assert_rows_equal(
        build_hits(events, february_settings).select("shard"), [("20210201",)]
    )


def make_duplicate_param_event(event_name: str, key: str, **columns) -> dict:
    return make_event(
        event_name, 0, "A", event_params=[param(key, None), param(key, 7)], **columns
    )


def test_duplicate_param_uses_first_value_even_if_null(spark):
    events = to_dataframe(
        spark, [make_duplicate_param_event("view_item", "ga_session_id")]
    )
    assert_rows_equal(flatten_events(events).select("session_id"), [(None,)])


def test_session_id_is_extracted_at_any_param_index(spark):
    def make_event_with_session_id_at(index: int) -> dict:
        padding = [None if i % 2 else param("other", 99) for i in range(index)]
        params = [*padding, param("ga_session_id", index), param("ga_session_id", -1)]
        return make_event("scroll", 0, event_params=params)

    events = staged(
        to_dataframe(
            spark, [make_event_with_session_id_at(index) for index in range(30)]
        )
    )
    assert_rows_equal(flatten_events(events).select("session_id"), zip(range(30)))


@pytest.mark.parametrize(
    "row",
    [
        make_duplicate_param_event("scroll", "ga_session_id"),
        make_duplicate_param_event("session_start", "page_title"),
    ],
)
def test_strict_mode_rejects_duplicate_params(spark, row):
    with pytest.raises(Exception, match="parameter key sent twice"):
        build_journey(
            staged(to_dataframe(spark, [*EVENTS, row])), Settings(strict=True)
        ).collect()


def test_strict_mode_ignores_unused_duplicate_params(spark):
    rows = [
        make_duplicate_param_event("page_view", "page_title"),
        make_duplicate_param_event("view_item", "coupon"),
        make_duplicate_param_event("view_item", "ga_session_id", shard="20190101"),
    ]
    assert flatten_events(to_dataframe(spark, rows), Settings(strict=True)).count() == 2

"""Test data quality audits and repairs on faulty synthetic events with hand-computed results."""

from datetime import date, timedelta

import pytest

from shoptrail import Table
from shoptrail.functions.times import DAY
from shoptrail.quality import queries
from tests.builders import (
    BASE_TIME,
    BASE_TIME_MICROS,
    make_event,
    param,
    make_revision,
    write_data_dir,
)
from tests.results import assert_rows_equal

FIRST_DAY = date(2020, 12, 1)
T0 = BASE_TIME_MICROS


def test_shard_arrival_lag(answer):
    shards = ["20201201"] * 3 + ["20201203", "intraday_20201201"]
    result_df = answer(
        "shard_arrival_lag", [make_event("scroll", 0, shard=shard) for shard in shards]
    )
    assert_rows_equal(result_df, [(FIRST_DAY, 0, 3, 0.75), (FIRST_DAY, 2, 1, 1.0)])


def test_restatement_changes(answer):
    original_events = [
        make_event("purchase", 0),
        make_event("scroll", 1),
        make_event("scroll", 1),
        make_event("scroll", DAY),
    ]
    updated_events = [
        make_event("purchase", 0, purchase_revenue=5.0),
        *(make_event("scroll", time) for time in (1, 2, 3)),
    ]
    restated_events = [
        event | {"exported_at": BASE_TIME + timedelta(2)} for event in updated_events
    ]
    restated_events.append(make_event("scroll", 9, exported_at=BASE_TIME))
    result_df = answer(
        "restatement_changes", original_events, restated_events=restated_events
    )
    assert_rows_equal(result_df, [("20201201", 3, 4, 2, 1, None, 5.0)])


def test_sku_feed_audit(answer):
    feed = [
        make_revision(1, "A", 1, list_price=9.0),
        make_revision(2, "A", 1, list_price=5.0),
    ]
    feed.append(make_revision(3, "A", 5, status="deleted"))
    cases = [
        ("A", 5.0, "not_yet_listed"),
        ("A", 5.004, "ok"),
        ("A", 5.01, "price_differs"),
        ("A", None, "no_price"),
        ("a", 5.0, "unknown"),
        ("A", 5.0, "deleted"),
        ("", 5.0, "missing_sku"),
    ]
    events = [
        make_event("view_item", day * DAY, items=[{"item_id": sku, "price": price}])
        for day, (sku, price, _) in enumerate(cases)
    ]
    assert_rows_equal(
        answer("sku_feed_audit", events, product_feed=feed).drop("last_time"),
        [
            (sku, finding, 1, T0 + day * DAY)
            for day, (sku, _, finding) in enumerate(cases)
        ],
    )


def test_order_reconciliation(answer):
    items = [{"item_revenue": 4.0, "quantity": 1}, {"item_revenue": 6.0}, None]
    totals_by_time = {0: (10.004, 1), 1: (10.01, 2)}
    events = [
        make_event(
            "purchase",
            time,
            items=items,
            transaction_id="t",
            purchase_revenue=revenue,
            total_item_quantity=quantity,
        )
        for time, (revenue, quantity) in totals_by_time.items()
    ]
    missing_field_problems = (
        "no_transaction_id",
        "no_items",
        "no_revenue",
        "no_quantity",
    )
    result_df = answer("order_reconciliation", [*events, make_event("purchase", 2)])
    assert_rows_equal(
        result_df.drop("user_pseudo_id", "transaction_id"),
        [
            (T0 + 1, problem, 10.01, 10.0, 2, 1)
            for problem in ("revenue_differs", "quantity_differs")
        ]
        + [
            (T0 + 2, problem, None, None, None, None)
            for problem in missing_field_problems
        ],
    )


def test_promotion_flight_audit(answer):
    schedule = [("Sale", BASE_TIME + timedelta(1))] * 2 + [("Unshown", None)]
    flights = [
        {
            "flight_id": flight_id,
            "promotion_name": name,
            "starts_at": BASE_TIME,
            "ends_at": ends_at,
        }
        for flight_id, (name, ends_at) in enumerate(schedule)
    ]
    interactions = [
        ("view", 0, "Sale"),
        ("view", DAY, "Sale"),
        ("select", 1, "Sale"),
        ("select", 1, "sale"),
    ]
    events = [
        make_event(f"{action}_promotion", time, items=[{"promotion_name": name}])
        for action, time, name in interactions
    ]
    assert_rows_equal(
        answer("promotion_flight_audit", events, promotion_flights=flights),
        [("Sale", 2, 1, 1, 1, 0), ("sale", 0, 0, 0, 0, 1), ("Unshown", 1, 0, 0, 0, 0)],
    )


@pytest.fixture
def dirty_dir(tmp_path) -> str:
    """Write a dataset with a restatement, intraday shards, a duplicate, a bot and missing IDs."""
    events = [
        *[make_event("view_item", 0, "a")] * 2,
        make_event("purchase", 1, None, session=None),
        make_event("view_item", 2, "A", shard="intraday_20201201"),
        *(
            make_event("view_item", time, "A", user="robot", session=9)
            for time in range(20)
        ),
        make_event("view_item", DAY, "A", user="spam", session=8),
        make_event(
            "view_item", 2 * DAY, "A", user="u2", session=2, shard="intraday_20201203"
        ),
    ]
    restated_events = [
        make_event("scroll", DAY, user="u3", session=3, exported_at=BASE_TIME)
    ]
    tables = {
        "web_events": events,
        "restated_events": restated_events,
        "product_feed": [make_revision(1, "A")],
    }
    return write_data_dir(tmp_path / "data", **tables)

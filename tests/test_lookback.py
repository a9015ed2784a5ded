"""Test which touchpoints are included in the running totals used for order attribution."""

import pytest

from shoptrail.functions.times import DAY
from shoptrail.registry import QUERIES
from shoptrail.reports import credit
from tests.builders import BASE_TIME_MICROS, make_event, write_data_dir
from tests.results import assert_matches_reference


@pytest.mark.parametrize("name", ["person_journey", "multi_touch_attribution"])
def test_excludes_touchpoints_outside_every_lookback_window(
    spark, tmp_path, monkeypatch, name
):
    touch_times = set()
    original_with_running = credit.with_running

    def spy_with_running(df, *keys, **measures):
        touch_times.update(
            row.time - BASE_TIME_MICROS for row in df.dropna(subset="copies").collect()
        )
        return original_with_running(df, *keys, **measures)

    monkeypatch.setattr(credit, "with_running", spy_with_running)
    events = [
        make_event(
            "purchase", 30 * DAY, "A", transaction_id="T1", purchase_revenue=8.0
        ),
        *(
            make_event("view_search_results", time)
            for time in (-1, 0, 30 * DAY, 30 * DAY + 1)
        ),
        make_event("view_search_results", DAY, user="never buys"),
    ]
    data_dir = write_data_dir(tmp_path / "data", web_events=events)
    assert_matches_reference(QUERIES[name](spark, data_dir), data_dir, name)
    assert touch_times == {0, 30 * DAY}

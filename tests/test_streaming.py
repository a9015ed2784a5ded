"""Test streaming jobs with out-of-order events and mid-batch failures."""

import math
import random

import pyarrow.parquet as pq
import pytest

from shoptrail import Table
from shoptrail.functions.times import HOUR, MINUTE
from shoptrail.registry import QUERIES
from shoptrail.settings import InvalidInputError
from shoptrail.streaming.activity import ActivitySessions
from shoptrail.streaming.follow_ups import AbandonedBaskets
from shoptrail.streaming.ingest import LineIngest
from tests.builders import to_arrow_table, make_event, write_data_dir
from tests.faults import stopped_at
from tests.results import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes input rows and runs a job on all available data."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_run(job, rows: list[dict] | None = None, table: str = "web_events"):
        if rows is not None:
            pq.write_table(
                to_arrow_table(rows, table),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        job.start(str(input_dir), availableNow=True).awaitTermination()

    return write_and_run


def test_lines_are_ingested_exactly_once_after_failure_between_table_writes(
    spark, tmp_path, deliver
):
    # Synthetic input: one valid line and one malformed line.
    raw_lines = [
        '{"event_date": "20201201", "event_timestamp": 5, "event_name": "scroll"}',
        "{",
    ]
    lines = [
        {"line_id": line_id, "file_name": "a", "line": text}
        for line_id, text in enumerate(raw_lines)
    ]
    job = LineIngest(spark, tmp_path)
    with stopped_at("quarantine"):
        deliver(job, lines, "export_lines")
    deliver(job)
    assert_rows_equal(
        job.result(), [("a", "loaded", 1, 0, 5), ("a", "malformed", 1, None, None)]
    )


def test_late_event_merges_two_sessions(spark, tmp_path, deliver):
    job = ActivitySessions(spark, tmp_path)
    deliver(
        job,
        [
            make_event("scroll", 0),
            make_event("scroll", HOUR),
            make_event("scroll", 90 * MINUTE + 1),
        ],
    )
    assert_rows_equal(job.result().select("events"), [(1,), (1,), (1,)])
    deliver(job, [make_event("scroll", 30 * MINUTE)])
    assert_rows_equal(job.result().select("events"), [(3,), (1,)])


def test_abandoned_basket_is_flagged_after_one_hour_and_retracted_by_late_purchase(
    spark, tmp_path, deliver
):
    job = AbandonedBaskets(spark, tmp_path)
    added_at = 50 * MINUTE
    deliver(
        job,
        [
            make_event("add_to_cart", added_at, "B", "A"),
            make_event("scroll", added_at + HOUR),
        ],
    )
    assert job.result().isEmpty() and job.flags.stored.read().isEmpty()
    deliver(job, [make_event("scroll", added_at + HOUR + 1, user=None)])
    assert_rows_equal(job.result().select("user_pseudo_id", "sku"), [("u1", "A")])
    deliver(job, [make_event("purchase", added_at + HOUR)])
    assert job.result().isEmpty()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_second_replay_ingests_new_files_and_rejects_modified_files(
    spark, tmp_path, name
):
    event_names = ["select_promotion", "add_to_cart", "purchase"]
    tables = {
        "web_events": [
            make_event(event_name, 0, "A", transaction_id="t1")
            for event_name in event_names
        ],
        # Three synthetic malformed lines.
        "export_lines": [
            {"line_id": line_id, "file_name": "a", "line": "{"} for line_id in range(3)
        ],
    }

    def write_and_replay(file_name: str, row_slice: slice):
        for table, rows in tables.items():
            (table_dir := tmp_path / "growing" / f"{table}.parquet").mkdir(
                parents=True, exist_ok=True
            )
            pq.write_table(
                to_arrow_table(rows[row_slice], table), table_dir / file_name
            )
        return QUERIES[name](spark, f"{tmp_path}/growing", output_dir=tmp_path)

    write_and_replay("first.parquet", slice(2))
    incremental_df = write_and_replay("second.parquet", slice(2, 3))
    assert_rows_equal(
        incremental_df,
        collect_sorted_rows(
            QUERIES[name](spark, write_data_dir(tmp_path / "whole", **tables))
        ),
    )
    with pytest.raises(InvalidInputError, match="changed or went"):
        write_and_replay("first.parquet", slice(1))

"""Test JSON Lines ingestion against Python's JSON parser. The bad records are synthetic."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType, StructType

from shoptrail.functions.json_events import parse_lines
from shoptrail.jobs.lines import IngestionStore
from shoptrail.jobs.queries import load_export_lines
from shoptrail.sources.export import web_events
from shoptrail.sources.schemas import COLLECTED_EVENT, INTEGER, NUMBER
from tests.builders import to_dataframe
from tests.faults import stopped_at
from tests.results import assert_rows_equal, collect_dicts

VALID_LINE = '{"event_date": "20201201", "event_timestamp": 5, "event_name": "scroll"}'


def with_field(field_json: str) -> str:
    return f"{VALID_LINE[:-1]}, {field_json}}}"


LINES_BY_STATUS = {
    "loaded": [
        VALID_LINE,
        f" {VALID_LINE}\t",
        VALID_LINE.replace("5", '"-5"'),
        VALID_LINE.replace("5", "9223372036854775807"),
        VALID_LINE.replace("scroll", "\\u00e9"),
        with_field('"unknown": [1, {"x": null}], "geo": null, "items": [null, {}]'),
        with_field('"items": [{"price": 3, "quantity": "2", "item_revenue": 6e0}]'),
    ],
    "malformed": [
        None,
        "",
        "null",
        "server busy",
        VALID_LINE[:-1],
        f"[{VALID_LINE}]",
        f"{VALID_LINE} {VALID_LINE}",
        f"{VALID_LINE}, 1",
        f"{VALID_LINE}]",
        VALID_LINE.replace('"', "'"),
        with_field('"items": [{"price": NaN}]'),
    ],
    "invalid": [
        "{}",
        VALID_LINE.replace('"20201201"', "20201201"),
        VALID_LINE.replace("20201201", "2020-12-01"),
        VALID_LINE.replace("20201201", "20201201\\n"),
        VALID_LINE.replace('"scroll"', "null"),
        *(
            VALID_LINE.replace("5", time)
            for time in ("null", "5.5", '"soon"', "true", str(2**63))
        ),
        with_field('"items": "none"'),
        with_field('"items": {}'),
        with_field('"items": [7]'),
        with_field('"items": [{"price": "3.5"}]'),
        with_field('"geo": []'),
        with_field('"geo": ""'),
        with_field('"ecommerce": {"purchase_revenue": "NaN"}'),
        with_field('"event_params": [{"key": "k", "value": {"int_value": "1 "}}]'),
        with_field('"event_params": [{"key": "k", "value": {"int_value": [1]}}]'),
    ],
}


def make_export_lines(spark, lines):
    rows = [
        {"line_id": n, "file_name": "a.json", "line": line}
        for n, line in enumerate(lines)
    ]
    return to_dataframe(spark, rows, "export_lines")


def coerce_to_type(value, data_type):
    """Coerce a parsed JSON value to its declared type. Raise TypeError if it is incompatible."""
    if value is None:
        return None
    if isinstance(data_type, StructType) and type(value) is dict:
        return {
            field.name: coerce_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and type(value) is list:
        return [coerce_to_type(element, data_type.elementType) for element in value]
    if (
        data_type == INTEGER
        and re.fullmatch("-?[0-9]+", str(value))
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    if data_type == NUMBER and type(value) in (int, float):
        return float(value)
    if data_type.typeName() == "string":
        return value
    raise TypeError(f"{value!r} is no {data_type}")


def classify_line(line: str | None) -> tuple[str, dict | None]:
    try:
        parsed = json.loads(line or "", parse_constant=int)
    except ValueError:
        return "malformed", None
    if not isinstance(parsed, dict):
        return "malformed", None
    try:
        event = coerce_to_type(parsed, COLLECTED_EVENT)
        date_match = re.fullmatch("[0-9]{8}", event["event_date"])
    except TypeError:
        return "invalid", None
    is_valid = date_match and None not in (
        event["event_timestamp"],
        event["event_name"],
    )
    return ("loaded", event) if is_valid else ("invalid", None)


@pytest.fixture(scope="module")
def sample(data_root):
    """Return the sample data directory and each line with its Python-parsed status and event."""
    lines = pq.read_table(data_root / "sf0.01" / "export_lines.parquet").to_pylist()
    return str(data_root / "sf0.01"), [
        (line, *classify_line(line["line"])) for line in lines
    ]


def test_parse_lines_assigns_expected_status(spark):
    expected = [
        (line, status) for status, lines in LINES_BY_STATUS.items() for line in lines
    ]
    assert [(line, classify_line(line)[0]) for line, _ in expected] == expected
    parsed = parse_lines(make_export_lines(spark, [line for line, _ in expected]))
    assert_rows_equal(parsed.select("line", "status"), expected)


def test_json_round_trip_preserves_events(spark, data_root, tmp_path):
    events = web_events(spark, str(data_root / "sf0.001")).drop("shard")
    store = IngestionStore(spark, tmp_path)
    store.load(make_export_lines(spark, map(json.dumps, collect_dicts(events))))
    stored = store.events.read()
    assert_rows_equal(
        stored.select(*events.columns), (row.values() for row in collect_dicts(events))
    )
    assert stored.filter("shard != event_date").isEmpty()


def test_load_is_idempotent_after_failure_between_table_writes(spark, tmp_path):
    lines = [VALID_LINE, VALID_LINE, "{}", "server busy"]
    store = IngestionStore(spark, tmp_path)
    with stopped_at("quarantine"):
        store.load(make_export_lines(spark, lines))
    store.load(make_export_lines(spark, lines))
    store.load(make_export_lines(spark, [*lines, VALID_LINE]))
    assert_rows_equal(store.events.read().select("line_id"), [(0,), (1,), (4,)])
    assert_rows_equal(
        store.quarantine.read(),
        [("a.json", 2, "invalid", "{}"), ("a.json", 3, "malformed", "server busy")],
    )


def test_load_export_lines(spark, sample):
    def extract_fields(event):
        params = [
            p for p in event["event_params"] or [] if p and p["key"] == "ga_session_id"
        ]
        return (
            *(
                event[n]
                for n in (
                    "event_date",
                    "event_timestamp",
                    "user_pseudo_id",
                    "event_name",
                )
            ),
            (params[0]["value"] or {}).get("int_value") if params else None,
            len(event["items"] or []),
            (event["ecommerce"] or {}).get("purchase_revenue"),
        )

    data_dir, lines = sample
    assert_rows_equal(
        load_export_lines(spark, data_dir),
        [
            (line["line_id"], status, *(extract_fields(event) if event else [None] * 7))
            for line, status, event in lines
        ],
    )

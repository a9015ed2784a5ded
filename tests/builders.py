"""Builders for small test tables. All visitors, accounts, orders and products are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.functions.times import DAY, HOUR, MINUTE
from shoptrail.settings import HOME_PAGE
from shoptrail.sources import schemas
from shoptrail.vocabulary import DISCOVERY_EVENTS, EVENT_TO_STEP

TABLE_SCHEMAS = {
    "web_events": schemas.EVENTS,
    "restated_events": schemas.RESTATED_EVENTS,
    "export_lines": schemas.EXPORT_LINES,
    "product_feed": schemas.PRODUCT_FEED,
    "promotion_flights": schemas.PROMOTION_FLIGHTS,
    "feature_log": schemas.FEATURE_LOG,
}

# Times in tests are microsecond offsets from this timestamp.
BASE_TIME = datetime(2020, 12, 1)
BASE_TIME_MICROS = int(BASE_TIME.replace(tzinfo=UTC).timestamp()) * 1_000_000

LISTING_TITLE = "Home | QUILLMERE Store"
PRODUCT_URL = HOME_PAGE + "Quillmere+Range/Lamp"


def param(key: str | None, value) -> dict:
    value_field = {int: "int_value", float: "double_value"}.get(
        type(value), "string_value"
    )
    return {"key": key, "value": {value_field: value}}


def make_event(
    name: str, time: int, *skus, user="u1", session=1, params=None, **columns
) -> dict:
    """Build an event row. Extra keyword arguments set `ecommerce` fields or top-level columns."""
    event_params = ({} if session is None else {"ga_session_id": session}) | (
        params or {}
    )
    shard = f"{BASE_TIME + timedelta(microseconds=time):%Y%m%d}"
    ecommerce = {
        key: columns.pop(key, None)
        for key in schemas.EVENTS["ecommerce"].dataType.names
    }
    return {
        "shard": shard,
        "event_date": shard,
        "event_timestamp": BASE_TIME_MICROS + time,
        "user_pseudo_id": user,
        "event_name": name,
        "event_params": [param(key, value) for key, value in event_params.items()],
        "items": [{"item_id": sku} for sku in skus],
        "ecommerce": ecommerce,
    } | columns


def make_landing(time: int, title=LISTING_TITLE, url=HOME_PAGE, **options) -> dict:
    page_params = {"page_title": title, "page_location": url}
    return make_event("session_start", time, params=page_params, **options)


def make_revision(revision_id: int, sku: str, day: int = -1, **columns) -> dict:
    """Build a row of the product catalogue's change log."""
    base_row = {
        "revision_id": revision_id,
        "item_id": sku,
        "updated_at": BASE_TIME + timedelta(day),
    }
    return base_row | {"status": "active"} | columns


def to_arrow_table(rows: list[dict], table: str = "web_events") -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))


def to_dataframe(
    spark: SparkSession, rows: list[dict], table: str = "web_events"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, table), TABLE_SCHEMAS[table])


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data folder. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def write_shard(folder: Path, rows: list[dict]) -> str:
    """Write one shard's events to a data folder whose events are partitioned by shard."""
    if not folder.exists():
        write_data_dir(folder)
        (folder / "web_events.parquet").unlink()
    shard_dir = folder / "web_events.parquet" / f"shard={rows[0]['shard']}"
    shard_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows).drop_columns("shard"), shard_dir / "events.parquet"
    )
    return str(folder)


def make_edge_case_tables(seed: int, size: int = 1500) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, shared ids, ties and boundary timestamps."""
    rng = random.Random(seed)
    events = [_make_edge_case_event(rng) for _ in range(size)]
    events += rng.choices(events, k=size // 10)
    events += [
        row | {"shard": "intraday_" + row["event_date"]} for row in events[: size // 20]
    ]
    restated = [
        row | {"exported_at": BASE_TIME + timedelta(days)}
        for days in (70, 71)
        for row in [*events, *(_make_edge_case_event(rng) for _ in range(size // 10))]
        if row["shard"] in ("20201130", "20201208") and rng.random() < 0.9
    ]
    times = [
        BASE_TIME + timedelta(days, hours=hours)
        for days in (0, 7, 30)
        for hours in (0, 1)
    ]
    feed = [
        {
            "revision_id": 10**6 + i,
            "item_id": rng.choice("ABCDE"),
            "updated_at": rng.choice([*times, datetime(2999, 1, 1)]),
            "status": rng.choice(["active", "active", "deleted", "Deleted"]),
            "category_path": rng.choice(
                ["Home/Lamps/Desk", "Home/", "/Rugs", "Home", "", None]
            ),
            "list_price": rng.choice([5.0, 5.004, 7.5, None]),
        }
        for i in range(20)
    ]
    flights = [
        {
            "flight_id": 10**6 + i,
            "promotion_name": rng.choice(["Sale", "sale", "Gifts", "Unshown"]),
            "starts_at": rng.choice(times),
            "ends_at": rng.choice([*times, None]),
        }
        for i in range(12)
    ]
    return {
        "web_events": events,
        "restated_events": restated,
        "product_feed": feed,
        "promotion_flights": flights,
    }


def _make_edge_case_event(rng: random.Random) -> dict:
    def pick(*options):
        return rng.choice(options)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def make_url():
        page = pick(
            HOME_PAGE, PRODUCT_URL, HOME_PAGE + "é", "https://elsewhere.example/", ""
        )
        return page + pick("", "", "?a=1#b", "#top?c")

    def make_item():
        return {
            "item_id": pick(*"ABCDEFGH", "a", "A ", "", "(not set)", None),
            "item_category": pick("Home", "home", None),
            "price": pick(5.0, 7.5, 0.0, float("inf"), None),
            "quantity": pick(1, 2, None),
            "item_revenue": pick(5.0, 10.0, None),
            "promotion_name": pick("Sale", "Gifts", "Unbooked", None),
        }

    time = (
        pick(0, 0, 1, 7, 8, 30, 31, 37) * DAY
        + pick(
            0, 0, MINUTE, 10 * MINUTE, 30 * MINUTE, HOUR, -HOUR, -30 * MINUTE, 5 * HOUR
        )
        + pick(0, 0, 0, 0, 1, -1)
    )
    # Simulate data skew: one visitor has over a third of the events.
    visitor = pick(3, rng.randrange(14), rng.randrange(14))
    params = [
        param("ga_session_id", pick(*[visitor // 2] * 8, 50 + visitor, -7, "3", None)),
        param("page_title", pick(LISTING_TITLE, "Lamp", "Lamp", "", None)),
        param("page_location", pick(make_url(), PRODUCT_URL, None)),
        param("page_referrer", make_url()),
        param(
            "search_term", pick("Desk  LAMP ", "desk lamp", "ÉTÉ", "\tlamp", " ", None)
        ),
        pick(
            param("ga_session_id", 99),
            param(None, 1.5),
            {"key": "page_title"},
            None,
            None,
        ),
    ]
    rng.shuffle(params)
    ecommerce = {
        "purchase_revenue": pick(0.0, 5.0, 10.0, 12.25, None),
        "total_item_quantity": pick(0, 1, 2, None),
        "transaction_id": pick(
            *[f"order-{rng.randrange(25)}"] * 5, "", "(not set)", None
        ),
    }
    source = {
        "name": pick("fall", "Fall", None),
        "medium": maybe_null("cpc"),
        "source": pick(*"ab"),
    }
    other_events = ("session_start", "page_view", "begin_checkout", "Purchase")
    return make_event(
        pick(*EVENT_TO_STEP, *DISCOVERY_EVENTS, *other_events),
        time,
        user={0: None, 1: "", 2: "ü"}.get(visitor, f"odd-{visitor}"),
        event_params=maybe_null(params),
        items=maybe_null([maybe_null(make_item()) for _ in range(rng.randrange(4))]),
        ecommerce=maybe_null(ecommerce),
        device=maybe_null({"category": pick("desktop", "Mobile", "", None)}),
        geo=maybe_null(
            {"region": pick("Öland", "north", None), "city": pick("Zed", None)}
        ),
        traffic_source=maybe_null(source),
        user_id=pick(None, None, "", f"odd-{visitor // 3}", f"account-{visitor // 2}"),
        event_server_timestamp_offset=pick(
            0, 5, 72 * HOUR, 72 * HOUR + 1, 40 * DAY, None
        ),
    )

"""Explicit schemas for the input datasets.

Schema inference is avoided because it requires a scan of the file footers and would infer the
`shard` partition column as numeric.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
WALL_CLOCK = TimestampNTZType()


def build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PARAMETER = build_struct(
    key=TEXT,
    value=build_struct(string_value=TEXT, int_value=INTEGER, double_value=NUMBER),
)

ITEM = build_struct(
    item_id=TEXT,
    item_name=TEXT,
    item_category=TEXT,
    price=NUMBER,
    quantity=INTEGER,
    item_revenue=NUMBER,
    item_list_name=TEXT,
    promotion_name=TEXT,
)

# A raw event from the collector, before it is assigned to a shard.
COLLECTED_EVENT = build_struct(
    event_date=TEXT,
    event_timestamp=INTEGER,
    user_pseudo_id=TEXT,
    event_name=TEXT,
    event_params=ArrayType(PARAMETER),
    items=ArrayType(ITEM),
    ecommerce=build_struct(
        purchase_revenue=NUMBER, total_item_quantity=INTEGER, transaction_id=TEXT
    ),
    device=build_struct(category=TEXT, operating_system=TEXT),
    geo=build_struct(country=TEXT, region=TEXT, city=TEXT),
    traffic_source=build_struct(name=TEXT, medium=TEXT, source=TEXT),
    user_id=TEXT,
    event_server_timestamp_offset=INTEGER,
)

EVENTS = StructType([StructField("shard", TEXT), *COLLECTED_EVENT])

RESTATED_EVENTS = StructType([*EVENTS, StructField("exported_at", WALL_CLOCK)])

EXPORT_LINES = build_struct(line_id=INTEGER, file_name=TEXT, line=TEXT)

PRODUCT_FEED = build_struct(
    revision_id=INTEGER,
    item_id=TEXT,
    updated_at=WALL_CLOCK,
    status=TEXT,
    item_name=TEXT,
    description=TEXT,
    category_path=TEXT,
    list_price=NUMBER,
)

PROMOTION_FLIGHTS = build_struct(
    flight_id=INTEGER,
    promotion_name=TEXT,
    creative_slot=TEXT,
    starts_at=WALL_CLOCK,
    ends_at=WALL_CLOCK,
)

FEATURE_LOG = build_struct(
    decision_id=INTEGER,
    user_pseudo_id=TEXT,
    session_id=INTEGER,
    shown_at=WALL_CLOCK,
    method=TEXT,
    probability=NUMBER,
)


def get_leaf_types(data_type: DataType, path: str = "") -> dict[str, DataType]:
    """Map the dotted path of each leaf field in a nested type to its data type."""
    if isinstance(data_type, ArrayType):
        return get_leaf_types(data_type.elementType, path)
    if not isinstance(data_type, StructType):
        return {path: data_type}
    prefix = f"{path}." if path else ""
    return {
        leaf_path: leaf_type
        for field in data_type
        for leaf_path, leaf_type in get_leaf_types(
            field.dataType, prefix + field.name
        ).items()
    }

"""Parsing and validating events that arrive as JSON text."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from shoptrail.sources.schemas import (
    COLLECTED_EVENT,
    INTEGER,
    TEXT,
    get_leaf_types,
    build_struct,
)

LOADED = "loaded"
MALFORMED = "malformed"
INVALID = "invalid"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser populates this column on a type mismatch in a numeric, array or struct field.
_CORRUPT_RECORD_COLUMN = "_misfit"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line`, adding its `status` and, for loaded lines, the typed `event`.

    A line is malformed unless it is exactly one JSON object, and invalid if that object does not
    match the event schema or is missing its date, timestamp or name.
    """
    fields = {field.name: _to_raw_type(field.dataType) for field in COLLECTED_EVENT}
    # A variant distinguishes the string "20201101" from the number 20201101.
    raw_schema = build_struct(
        **fields | {"event_date": VariantType(), _CORRUPT_RECORD_COLUMN: TEXT}
    )
    options = _STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
    }

    raw_event = F.col("event")
    is_valid = (
        raw_event[_CORRUPT_RECORD_COLUMN].isNull()
        & (F.schema_of_variant(raw_event.event_date) == "STRING")
        & raw_event.event_date.cast("string").rlike(r"\A[0-9]{8}\z")
        & raw_event.event_timestamp.isNotNull()
        & raw_event.event_name.isNotNull()
        & _has_valid_integers(raw_event, COLLECTED_EVENT)
    )
    status = F.when(~_is_single_json_object(F.col("line")), MALFORMED).when(
        is_valid, LOADED
    )
    typed_event = raw_event.dropFields(_CORRUPT_RECORD_COLUMN).cast(COLLECTED_EVENT)
    return (
        lines.withColumn("event", F.from_json("line", raw_schema, options))
        .withColumn("status", status.otherwise(INVALID))
        .withColumn("event", F.when(F.col("status") == LOADED, typed_event))
    )


def _is_single_json_object(line: Column) -> Column:
    """Check whether the line is exactly one JSON object.

    Spark's parser ignores trailing content, so the line is wrapped in an array that ends with a
    sentinel. The sentinel is the line's own hash, so the line's content cannot spoof it.
    """
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(F.lit("["), line, F.lit(","), sentinel, F.lit("]"))
    trailing = F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return F.coalesce(
        line.rlike(r"\A\s*\{") & (trailing == F.array(sentinel)), F.lit(False)
    )


def _to_raw_type(data_type: DataType) -> DataType:
    """Recursively replace integer types with strings, since some files quote their integers."""
    if isinstance(data_type, StructType):
        return build_struct(
            **{field.name: _to_raw_type(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_raw_type(data_type.elementType))
    return TEXT if data_type == INTEGER else data_type


def _has_valid_integers(value: Column, data_type: DataType) -> Column:
    """Check that every raw integer field, at any depth, is null or a valid 64-bit integer."""
    if isinstance(data_type, StructType):
        fields = (
            field
            for field in data_type
            if INTEGER in get_leaf_types(field.dataType).values()
        )
        return reduce(
            operator.and_,
            (_has_valid_integers(value[f.name], f.dataType) for f in fields),
        )
    if isinstance(data_type, ArrayType):
        is_valid = F.forall(
            value, lambda entry: _has_valid_integers(entry, data_type.elementType)
        )
    else:
        is_valid = value.rlike(r"\A-?[0-9]+\z") & value.try_cast(INTEGER).isNotNull()
    return value.isNull() | is_valid

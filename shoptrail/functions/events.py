"""Column expressions over the nested event record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail import vocabulary as V
from shoptrail.functions.values import map_values
from shoptrail.settings import Settings

SESSION_PARAM = "ga_session_id"
REVENUE_COLUMN = "ecommerce.purchase_revenue"

_PROBED_ENTRIES = 7


def param(key: str, value_field: str = "string_value") -> Column:
    """Return `value_field` of the first event parameter with this key, or null if there is none.

    Unlike a lambda over the entries, searching the key array supports codegen and lets the Parquet
    scan prune the other value fields.
    """
    return F.expr(_param_lookup_sql(key, value_field))


def has_duplicate_param(key: str) -> Column:
    """Check whether the event contains this parameter more than once."""
    return (
        F.size(F.filter(F.col("event_params.key"), lambda param_key: param_key == key))
        > 1
    )


def event_name_in(*event_names: str) -> Column:
    """Check whether the event name exactly matches one of `event_names`."""
    return F.col("event_name").isin(*event_names)


def session_id() -> Column:
    """Return the collected session id, ignoring ids sent as strings.

    Nearly every query evaluates this for every event, so the first entries are checked by index,
    which is about twice as fast as `param`. A full search runs only if none of them match.
    """
    entries = (f"get(event_params, {index})" for index in range(_PROBED_ENTRIES))
    cases = (
        f"WHEN {e}.key = '{SESSION_PARAM}' THEN {e}.value.int_value" for e in entries
    )
    return F.expr(
        f"CASE {' '.join(cases)} ELSE {_param_lookup_sql(SESSION_PARAM, 'int_value')} END"
    )


def event_time() -> Column:
    return F.timestamp_micros("event_timestamp")


def item_count() -> Column:
    """Return the size of `items`, or 0 if null. Reads one field so the others can be pruned."""
    return F.coalesce(F.array_size(F.col("items.item_id")), F.lit(0)).cast("long")


def select_item_fields(*names: str) -> Column:
    """Project `items` to the given fields so the scan can prune the others."""
    return F.arrays_zip(*(F.col(f"items.{name}").alias(name) for name in names))


def page_url(key: str) -> Column:
    """Return the URL in an event parameter, without its query string and fragment."""
    return F.substring_index(F.substring_index(param(key), "?", 1), "#", 1)


def session_start_param(key: str) -> Column:
    """Return a lowercased string parameter for `session_start` events, and null for others."""
    return F.when(event_name_in("session_start"), F.lower(param(key)))


def session_dimensions() -> dict[str, Column]:
    """Return the device, location and traffic source columns, keyed by report column name."""
    return {
        "category": F.col("device.category"),
        "region": F.col("geo.region"),
        "city": F.col("geo.city"),
        "source_medium": F.concat("traffic_source.source", "traffic_source.medium"),
        "campaign_name": F.col("traffic_source.name"),
    }


def discovery_method(settings: Settings) -> Column:
    """Return the event's discovery method, or null. Landings require a non-null page title."""
    on_listing = F.lower(param("page_title")).contains(settings.listing_title.lower())
    on_product = F.lower(param("page_location")).contains(settings.product_url.lower())
    landing_type = F.elt(
        on_listing.cast("int") + 1,
        F.when(on_product, V.PRODUCT_LANDING),
        F.lit(V.LISTING_LANDING),
    )
    return (
        F.when(event_name_in("select_promotion"), V.PROMOTION)
        .when(event_name_in("view_search_results"), V.SEARCH)
        .when(event_name_in("session_start"), landing_type)
    )


def funnel_step() -> Column:
    """Map the event name to its funnel step, or null if it has none."""
    return map_values("event_name", V.EVENT_TO_STEP)


def _param_lookup_sql(key: str, value_field: str) -> str:
    return f"get(event_params.value.{value_field}, int(array_position(event_params.key, {key!r})) - 1)"

"""Parse the data service's stored JSON responses in the JVM, using an explicit schema per feed.

A valid response is a list of records or an object of equal-length column arrays, either at the top level or
nested under a `data` field.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    get_json_object,
    lit,
    map_contains_key,
    map_values,
    posexplode_outer,
    size,
    when,
    xxhash64,
)

from gridtide.columns import FEED
from gridtide.functions.cells import is_blank, parse_number, parse_time

REQUEST_COLUMNS = ("payload_id", *FEED, "request_day", "fetched_at")
QUARANTINE_STATUSES = ("missing", "malformed")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_COLUMN_ARRAYS_TYPE = "map<string, array<string>>"


@dataclass(frozen=True)
class Feed:
    """A data service feed and the JSON field that holds its value in MW."""

    series: str
    kind: str
    value_member: str
    in_components: bool = False

    def owns_row(self) -> Column:
        return (col("series") == self.series) & (col("kind") == self.kind)

    def members(self) -> dict[str, str]:
        """Map each output column to its source JSON field."""
        return {
            "publish_time": "publishTime",
            "start_time": "startTime",
            "fuel_type": "fuelType",
            "value_mw": self.value_member,
        }


# The service's four feeds and their value fields. Actual supply has one record per fuel type.
DEMAND_ACTUAL = Feed("demand", "actual", "initialTransmissionSystemDemandOutturn")
DEMAND_FORECAST = Feed("demand", "forecast", "nationalDemand")
SUPPLY_ACTUAL = Feed("supply", "actual", "generation", in_components=True)
SUPPLY_FORECAST = Feed("supply", "forecast", "indicatedGeneration")
FEEDS = (DEMAND_ACTUAL, DEMAND_FORECAST, SUPPLY_ACTUAL, SUPPLY_FORECAST)

# Actual demand excluding station load, pumping and exports. This is the forecast's target.
NARROW_DEMAND_FIELD = "initialDemandOutturn"


def parse_payloads(
    payloads_df: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    extra_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each response into one row with a `status` and an array of `records` with string fields.

    The status is `ok`, `empty`, `missing` or `malformed`. Only the last two keep their raw `payload`.
    `extra_fields` maps additional column names to their source JSON fields.
    """
    feed_fields = {feed: {**feed.members(), **(extra_fields or {})} for feed in feeds}
    records_type = _record_list_type(feed_fields[feeds[0]])

    list_records = _case_by_feed(
        {
            feed: _parse_record_list(fields.values()).cast(records_type)
            for feed, fields in feed_fields.items()
        }
    )
    zipped_records = _case_by_feed(
        {
            feed: _zip_columns(fields.values()).cast(records_type)
            for feed, fields in feed_fields.items()
        }
    )
    has_only_objects = forall("listed", lambda record: record.isNotNull())
    status = (
        when(array_size("records") > 0, "ok")
        .when(col("records").isNotNull(), "empty")
        .when(is_blank("payload"), "missing")
        .otherwise("malformed")
    )
    return (
        payloads_df.withColumn("is_one_value", _is_single_json_value())
        .withColumn("listed", when(col("is_one_value"), list_records))
        .withColumn(
            "columns",
            when(col("is_one_value") & col("listed").isNull(), _parse_column_arrays()),
        )
        .withColumn(
            "records",
            when(has_only_objects, col("listed")).when(
                _has_equal_column_lengths(), zipped_records
            ),
        )
        .select(
            *REQUEST_COLUMNS,
            status.alias("status"),
            when(col("records").isNull(), col("payload")).alias("payload"),
            "records",
        )
    )


def flatten_records(parsed_df: DataFrame) -> DataFrame:
    """Explode `records` into typed rows. A response without records yields one row with a null `record_no`.

    Filter after this step, not before: Spark would parse the JSON again to evaluate an earlier filter.
    """
    field_names = parsed_df.schema["records"].dataType.elementType.names
    parsers = {"publish_time": parse_time, "start_time": parse_time, "fuel_type": col}
    typed_columns = [
        parsers.get(name, parse_number)(f"record.{name}").alias(name)
        for name in field_names
    ]
    return parsed_df.select(
        "*", posexplode_outer("records").alias("record_no", "record")
    ).select(*REQUEST_COLUMNS, "status", "payload", "record_no", *typed_columns)


def get_invalid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their raw payload and status."""
    return parsed_df.filter(col("status").isin(*QUARANTINE_STATUSES)).select(
        *REQUEST_COLUMNS, "payload", "status"
    )


def _case_by_feed(exprs_by_feed: Mapping[Feed, Column]) -> Column:
    return coalesce(
        *(when(feed.owns_row(), expr) for feed, expr in exprs_by_feed.items())
    )


def _record_list_type(field_names) -> str:
    return f"array<struct<{', '.join(f'`{name}`: string' for name in field_names)}>>"


def _is_single_json_value() -> Column:
    """Check that the payload is a single JSON value, so it can't break out of a JSON wrapper.

    The payload is wrapped in an array, followed by a sentinel that must parse as the second element.
    The sentinel is the payload's own hash, which in practice it can't contain.
    """
    sentinel = xxhash64("payload").cast("string")
    return (
        get_json_object(
            concat(lit("["), "payload", lit(',"'), sentinel, lit('"]')), "$[1]"
        )
        == sentinel
    )


def _parse_json_strict(type_name: str) -> Column:
    """Parse the payload as exactly one JSON document of the given type, returning null on failure.

    `from_json` ignores trailing text, accepts an object as a single-element array, and tolerates some errors.
    To catch these, parse the payload as the first of exactly two array elements, with a corrupt record column.
    """
    wrapped = concat(lit('{"items":['), "payload", lit(",null]}"))
    parsed = from_json(
        wrapped, f"items array<{type_name}>, rejected string", _STRICT_JSON
    )
    validated = _null_unless(
        parsed,
        lambda result: result["rejected"].isNull() & (size(result["items"]) == 2),
    )
    return get(validated["items"], 0)


def _null_unless(value: Column, predicate) -> Column:
    """Equivalent to `when(predicate(value), value)`, but evaluates `value` only once."""
    return get(F.filter(array(value), predicate), 0)


def _parse_record_list(field_names) -> Column:
    records_type = _record_list_type(field_names)
    return coalesce(
        _parse_json_strict(records_type),
        _parse_json_strict(f"struct<data: {records_type}>")["data"],
    )


def _parse_column_arrays() -> Column:
    top_level = _null_unless(
        _parse_json_strict(_COLUMN_ARRAYS_TYPE),
        lambda columns: ~map_contains_key(columns, "data"),
    )
    return coalesce(
        _parse_json_strict(f"struct<data: {_COLUMN_ARRAYS_TYPE}>")["data"], top_level
    )


def _first_column_length() -> Column:
    return coalesce(array_size(get(map_values("columns"), 0)), lit(0))


def _has_equal_column_lengths() -> Column:
    return forall(
        map_values("columns"),
        lambda values: array_size(values) == _first_column_length(),
    )


def _zip_columns(field_names) -> Column:
    null_array = array_repeat(lit(None).cast("string"), _first_column_length())
    return arrays_zip(
        *(coalesce(col("columns")[name], null_array) for name in field_names)
    )

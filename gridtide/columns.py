"""Key column definitions and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

SERIES = ("area_id", "series")
FEED = (*SERIES, "kind")
PERIOD = (*SERIES, "start_time")
FEED_PERIOD = (*FEED, "start_time")

SERIES_NAMES = ("demand", "supply")
KINDS = ("actual", "forecast")


def quote_column_names(names: Iterable[str]) -> list[str]:
    """Backtick-quote names from a file header so Spark doesn't interpret dots as nested field access."""
    return [f"`{name.replace('`', '``')}`" for name in names]


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a ValueError listing all columns in `names` that are missing from `df`, if any."""
    missing = sorted(set(names).difference(df.columns))
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")

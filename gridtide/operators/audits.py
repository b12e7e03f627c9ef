"""Data quality checks for feed completeness, parse errors and revisions. They report issues without removing data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    timestamp_seconds,
    when,
)

from gridtide.columns import FEED, FEED_PERIOD, SERIES
from gridtide.functions import clock
from gridtide.functions.cells import is_blank, parse_number, parse_time
from gridtide.operators.ordering import is_train, is_valid
from gridtide.operators.reshape import named, stack_rows

# A day has 48 periods, or 46 or 50 on daylight saving time transitions.
PLAUSIBLE_DAY_COUNTS = (46, 48, 50)
PREVIEW_DAYS = 10
DAY_GRID = (*FEED, "settlement_date", "phase")
LATE_AFTER_SECONDS = clock.DAY

CELL_PARSERS = {
    "publish_time": parse_time,
    "start_time": parse_time,
    "value_mw": parse_number,
}


def count_feeds(combined: DataFrame) -> DataFrame:
    """Count rows by series, kind and feed in a single scan. `place` ranks each label by descending row count."""
    labels = {
        "series": col("series"),
        "kind": col("kind"),
        "feed": concat_ws("/", "series", "kind"),
    }
    feed_counts = combined.groupBy("series", "kind").count()
    unpivoted = stack_rows(
        feed_counts,
        ["count"],
        ({"dimension": name, "label": label} for name, label in labels.items()),
    )
    rank_window = Window.partitionBy("dimension").orderBy(desc("n_rows"), "label")
    totals = unpivoted.groupBy("dimension", "label").agg(F.sum("count").alias("n_rows"))
    return totals.withColumn("place", row_number().over(rank_window))


def count_splits(periods: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Return each series' total, training and validation row counts, and its validation start time."""
    return periods.groupBy(*keys).agg(
        count("*").alias("wide_rows"),
        count_if(is_train()).alias("train_rows"),
        count_if(is_valid()).alias("valid_rows"),
        F.min(when(is_valid(), col("start_time"))).alias("valid_from"),
    )


def encode_period_bitmasks(
    publications: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Encode each non-null start time as a bit in `seen` per `DAY_GRID` (a UTC day's half-hours, offset by `phase`)."""
    return publications.dropna(subset=["start_time"]).select(
        *FEED,
        clock.utc_date().alias("settlement_date"),
        clock.grid_phase().alias("phase"),
        _bit(clock.period_of_day()).alias("seen"),
        *extra_columns,
    )


def merge_period_bitmasks(bitmasks: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge bitmasks into one row per `DAY_GRID`, representing the exact set of start times in 1/48 of the rows."""
    return bitmasks.groupBy(*DAY_GRID).agg(bit_or("seen").alias("seen"), *aggregates)


def count_periods_per_day(merged_bitmasks: DataFrame, *aggregates: Column) -> DataFrame:
    """Count distinct start times (`n`) per feed and UTC day, and flag plausible counts in `passes`."""
    n = F.sum(bit_count("seen"))
    by_day = merged_bitmasks.groupBy(*FEED, "settlement_date")
    return by_day.agg(
        n.alias("n"), n.isin(*PLAUSIBLE_DAY_COUNTS).alias("passes"), *aggregates
    )


def find_implausible_days(publications: DataFrame) -> DataFrame:
    """Return the days that fail `count_periods_per_day`, flagging the first ten per series with `in_preview`."""
    preview_window = Window.partitionBy(*SERIES).orderBy("kind", "settlement_date")
    failed = (
        count_periods_per_day(
            merge_period_bitmasks(encode_period_bitmasks(publications))
        )
        .filter(~col("passes"))
        .drop("passes")
    )
    return failed.withColumn(
        "in_preview", row_number().over(preview_window) <= PREVIEW_DAYS
    )


def add_local_settlement_periods(
    df: DataFrame, timezone: str = clock.SETTLEMENT_ZONE
) -> DataFrame:
    """Add the local settlement date and period, and the number of periods in that day."""
    period = (
        clock.periods_since_local_midnight("settlement_date", "start_time", timezone)
        + 1
    )
    return df.withColumn(
        "settlement_date", clock.local_date("start_time", timezone)
    ).withColumns(
        {
            "settlement_period": period.cast("short"),
            "periods_in_day": clock.periods_in_local_day(
                "settlement_date", timezone
            ).cast("short"),
        }
    )


def find_incomplete_local_days(
    publications: DataFrame, timezone: str = clock.SETTLEMENT_ZONE
) -> DataFrame:
    """Find local days with missing periods within each feed's date range, including days with no data.

    Each day's periods are packed into a bitmask, so only one row per feed and day is shuffled.
    """
    daily_counts = (
        add_local_settlement_periods(
            publications.dropna(subset=["start_time"]), timezone
        )
        .groupBy(*FEED, col("settlement_date").alias("seen"))
        .agg(bit_count(bit_or(_bit(col("settlement_period")))).alias("n"))
    )
    next_date = lead("seen").over(Window.partitionBy(*FEED).orderBy("seen"))
    return (
        daily_counts.withColumn("until", coalesce(date_sub(next_date, 1), "seen"))
        .withColumn("offset", explode(sequence(lit(0), datediff("until", "seen"))))
        .withColumn("settlement_date", date_add("seen", "offset"))
        .select(
            *FEED,
            "settlement_date",
            clock.periods_in_local_day("settlement_date", timezone)
            .cast("int")
            .alias("expected"),
            when(col("offset") == 0, col("n")).otherwise(0).alias("n"),
        )
        .filter(col("n") < col("expected"))
    )


def find_outages(wide: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Find gaps of consecutive half-hours with no actual, bounded on both sides by periods that have one.

    Each series is first aggregated to two bitmasks per day. Only the first and last periods of each day's
    contiguous runs of actuals are then sorted, regardless of how many rows the series has.
    """
    slot_bit = _bit(clock.period_of_day())
    daily_bitmasks = wide.groupBy(
        *keys, clock.interval_index("start_time", clock.DAY).alias("day")
    ).agg(
        bit_or(slot_bit).alias("present"),
        bit_or(when(col("actual").isNotNull(), slot_bit)).alias("covered"),
    )
    n_present = bit_count("present")
    rank_offset = (
        F.sum(n_present).over(Window.partitionBy(*keys).orderBy("day")) - n_present
    )
    actual_mask = col("covered")
    continuation_mask = actual_mask.bitwiseAND(shiftleft(actual_mask, 1))
    boundary_mask = actual_mask.bitwiseXOR(
        continuation_mask.bitwiseAND(shiftright(actual_mask, 1))
    )
    slots_of_day = sequence(lit(0), lit(clock.PERIODS_PER_DAY - 1))
    boundaries = (
        daily_bitmasks.withColumn("earlier_days", rank_offset)
        .withColumn("bit", explode(slots_of_day))
        .filter(bit_get(boundary_mask, "bit") == 1)
        .select(
            *keys,
            (col("day") * clock.PERIODS_PER_DAY + col("bit")).alias("slot"),
            (bit_get(continuation_mask, "bit") == 0).alias("opens"),
            (
                col("earlier_days")
                + bit_count(col("present").bitwiseAND(_bit(col("bit")) - 1))
            ).alias("rank"),
        )
    )

    def get_gap_size(name: str) -> Column:
        return col(name) - lag(name).over(Window.partitionBy(*keys).orderBy("slot")) - 1

    gaps = boundaries.withColumns(
        {"n_periods": get_gap_size("slot"), "n_present": get_gap_size("rank")}
    )
    return gaps.filter(col("opens") & (col("n_periods") > 0)).select(
        *keys,
        timestamp_seconds((col("slot") - col("n_periods")) * clock.HALF_HOUR).alias(
            "gap_start"
        ),
        timestamp_seconds(col("slot") * clock.HALF_HOUR).alias("gap_end"),
        "n_periods",
        (col("n_periods") - col("n_present")).alias("n_absent"),
    )


def classify_cells(lines: DataFrame) -> DataFrame:
    """Classify each text cell as `missing`, `readable` or `unreadable`. Keep the raw `line` only on parse failures."""
    statuses = {
        name: when(is_blank(name), "missing")
        .when(parse(name).isNull(), "unreadable")
        .otherwise("readable")
        for name, parse in CELL_PARSERS.items()
    }
    classified = lines.select(
        *FEED, *named(statuses), struct(*CELL_PARSERS).alias("line")
    )
    return classified.withColumn(
        "line", when(lit("unreadable").isin(*map(col, CELL_PARSERS)), col("line"))
    )


def select_unparseable_lines(classified: DataFrame) -> DataFrame:
    return classified.dropna(subset=["line"]).select(*FEED, "line.*")


def count_cells(classified: DataFrame) -> DataFrame:
    """Count cells by parse status for each feed and text column."""
    status_counts = classified.groupBy(*FEED, *CELL_PARSERS).count()
    cells = stack_rows(
        status_counts,
        [*FEED, "count"],
        ({"column_name": name, "grade": col(name)} for name in CELL_PARSERS),
    )
    count_aggs = {
        f"n_{status}": F.sum(when(col("grade") == status, col("count")).otherwise(0))
        for status in ("missing", "readable", "unreadable")
    }
    return cells.groupBy(*FEED, "column_name").agg(
        F.sum("count").alias("n_rows"), *named(count_aggs)
    )


def summarise_revisions(publications: DataFrame) -> DataFrame:
    """Return version counts, first-to-last value changes and late-arrival counts for each feed."""
    versions = (
        publications.dropna(subset=["publish_time", "start_time", "value_mw"])
        .groupBy(*FEED_PERIOD, "publish_time")
        .agg(
            F.max("value_mw").alias("value_mw"), F.min("fetched_at").alias("fetched_at")
        )
    )
    periods = versions.groupBy(*FEED_PERIOD).agg(
        count("*").alias("n_versions"),
        F.abs(
            max_by("value_mw", "publish_time") - min_by("value_mw", "publish_time")
        ).alias("change"),
        count_if(
            clock.seconds_between("publish_time", "fetched_at") > LATE_AFTER_SECONDS
        ).alias("n_late"),
    )
    return periods.groupBy(*FEED).agg(
        count("*").alias("n_periods"),
        F.sum("n_versions").alias("n_versions"),
        count_if(col("change") > 0).alias("n_changed"),
        avg("change").alias("mean_abs_change"),
        F.max("change").alias("max_abs_change"),
        F.sum("n_late").alias("n_late"),
    )


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))

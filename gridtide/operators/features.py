"""Model features for the wide table.

The standard features use row offsets, so after a missing period `lag_48` no longer refers to the same time on
the previous day. `add_same_time_features` uses time offsets instead. Apart from `lag_1` and `lag_30m`, features
only use measurements that are at least a day old.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    cos,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    raise_error,
    sin,
    stddev_samp,
    struct,
    when,
)

from gridtide.columns import KINDS, quote_column_names, require_columns
from gridtide.functions import clock
from gridtide.functions.numeric import forecast_error
from gridtide.operators.anomalies import is_anomaly, zscore
from gridtide.operators.layout import Layout
from gridtide.operators.ordering import (
    POSITION,
    SLOT,
    time_ordered_window,
    last_rows,
    apply_period_windows,
    apply_row_windows,
)
from gridtide.operators.rolling import WEEK_ROWS, RollingSpec, add_rolling
from gridtide.sources.files import materialize

DAY_ROWS = clock.PERIODS_PER_DAY

FEATURES = (
    "lag_1",
    "lag_48",
    "lag_96",
    "roll7d_same_time",
    "roll7d_std",
    "hour_sin",
    "hour_cos",
    "dow",
    "is_weekend",
    "forecast_error_lag1",
)
FEATURE_LOOKBACK_ROWS = DAY_ROWS + WEEK_ROWS - 1

REGIME_FEATURES = (
    "zscore_lag48",
    "volatility_lag48",
    "trend_dev_lag48",
    "anomaly_lag48",
    "mean_diff_lag48",
    "is_peak",
    "is_winter",
)
REGIME_LOOKBACK_ROWS = 2 * DAY_ROWS + WEEK_ROWS - 1

SAME_TIME_FEATURES = (
    "lag_30m",
    "lag_24h",
    "lag_48h",
    "error_24h",
    "same_time_mean",
    "same_time_std",
    "row_lag_shifted",
)
MIN_SAME_TIME_VALUES = 3


def add_features(wide: DataFrame, layout: Layout) -> DataFrame:
    """Add the ten `FEATURES`, keeping every row and column."""
    require_columns(wide, ["start_time", *KINDS])
    return apply_row_windows(wide, layout, feature_step, before=FEATURE_LOOKBACK_ROWS)


def feature_step(rows: DataFrame, partition: Sequence[str]) -> DataFrame:
    """Compute the window columns for `add_features`.

    Despite their names, `roll7d_same_time` averages a week of consecutive rows ending one day earlier, and
    `forecast_error_lag1` is lagged by one day.
    """
    window = time_ordered_window(rows, partition)
    lagged = rows.withColumns(
        {
            **{
                f"lag_{n}": lag("actual", n).over(window)
                for n in (1, DAY_ROWS, 2 * DAY_ROWS)
            },
            "hour_sin": sin(clock.hour_angle()),
            "hour_cos": cos(clock.hour_angle()),
            "dow": clock.utc_weekday().cast("short"),
            "is_weekend": clock.is_weekend().cast("byte"),
            "forecast_error_lag1": lag(forecast_error(), DAY_ROWS).over(window),
        }
    )
    with_rolling = add_rolling(
        lagged,
        partition,
        [RollingSpec("actual", "roll7d_same_time", "roll7d_std", DAY_ROWS)],
    )
    return with_rolling.select(
        *quote_column_names(name for name in rows.columns if name not in FEATURES),
        *FEATURES,
    )


def feature_context(wide: DataFrame, layout: Layout) -> DataFrame:
    """Return the trailing rows of each series that later periods need as feature lookback."""
    return last_rows(wide, layout, FEATURE_LOOKBACK_ROWS).drop("from_end")


def extend_features(
    context: DataFrame, new_periods: DataFrame, layout: Layout
) -> DataFrame:
    """Compute features for `new_periods` incrementally from an earlier `feature_context`, matching a full rebuild.

    Fails if a new period precedes a stored one, as that would change stored features. Rebuild the series instead.
    """
    period_keys = [*layout.keys, "start_time"]
    rows = context.withColumn("_new", lit(False)).unionByName(
        new_periods.withColumn("_new", lit(True))
    )

    def validate_and_add_features(
        numbered: DataFrame, partition: Sequence[str]
    ) -> DataFrame:
        precedes_stored = col("_new") & ~lead("_new", 1, True).over(
            time_ordered_window(numbered, partition)
        )
        error_message = concat_ws(
            " ", lit("A new period is earlier than stored features:"), *period_keys
        )
        validated_flag = when(precedes_stored, raise_error(error_message)).otherwise(
            col("_new")
        )
        return feature_step(numbered.withColumn("_new", validated_flag), partition)

    return (
        apply_row_windows(
            rows,
            layout,
            validate_and_add_features,
            before=FEATURE_LOOKBACK_ROWS,
            after=1,
        )
        .filter("_new")
        .drop("_new")
    )


def restate_features(wide: DataFrame, changes: DataFrame, layout: Layout) -> DataFrame:
    """Recompute features for the materialized `changes` to a wide table and the rows whose lookback includes them.

    `changes` holds periods with an `outcome` and their new measures. They are upserted into `wide`, which need not
    contain them yet, although `layout` must account for them. `reason` is the outcome for changed rows and `follows`
    otherwise. Of the rows before a series' first change, only its `feature_context` is passed to the windows.
    """
    first_changes = materialize(
        changes.groupBy(*layout.keys).agg(F.min("start_time").alias("_first_change"))
    )
    affected = layout.attach_stored(wide, first_changes).dropna(subset="start_time")

    # A struct join key treats nulls as equal and, unlike a null-safe join, preserves the input partitioning.
    def add_group_key(rows: DataFrame, time: Column) -> DataFrame:
        return rows.withColumn("_group", struct(*layout.keys, time.alias("time"))).drop(
            *layout.keys
        )

    # Rows before the first change form one group, trimmed to the lookback. Each later period is its own group.
    time = col("start_time")
    group_layout = replace(layout, keys=("_group",))
    periods = add_group_key(affected, when(time >= col("_first_change"), time)).drop(
        "_first_change"
    )
    new_names = {name: f"_new_{name}" for name in ("start_time", *KINDS)}
    updates = group_layout.deal(
        add_group_key(changes, time)
        .withColumnsRenamed(new_names)
        .select("_group", "outcome", *new_names.values())
    )
    joined = feature_context(periods, group_layout).join(
        updates.hint("merge"), "_group", "full"
    )
    merged_values = {
        name: when(isnull("outcome"), col(name)).otherwise(col(new_names[name]))
        for name in new_names
    }
    key_columns = {key: col("_group")[key] for key in layout.keys}
    upserted = joined.withColumns(key_columns | merged_values).select(
        *quote_column_names(wide.columns), "outcome"
    )

    def add_reason_and_features(rows: DataFrame, partition: Sequence[str]) -> DataFrame:
        last_change = F.max(when(isnotnull("outcome"), col(POSITION))).over(
            time_ordered_window(rows, partition)
        )
        reason = coalesce(
            "outcome",
            when(col(POSITION) - last_change <= FEATURE_LOOKBACK_ROWS, "follows"),
        )
        return feature_step(rows.withColumn("reason", reason), partition)

    return (
        apply_row_windows(
            layout.staged(upserted),
            layout,
            add_reason_and_features,
            before=FEATURE_LOOKBACK_ROWS,
        )
        .dropna(subset="reason")
        .drop("outcome")
    )


def add_regime_features(wide: DataFrame, layout: Layout) -> DataFrame:
    """Add the `REGIME_FEATURES`: load anomaly and volatility measures lagged by a day, plus peak and winter flags."""
    return apply_row_windows(wide, layout, regime_step, before=REGIME_LOOKBACK_ROWS)


def regime_step(rows: DataFrame, partition: Sequence[str]) -> DataFrame:
    """Compute the window columns for `add_regime_features`."""
    lagged = rows.withColumn(
        "_actual", lag("actual", DAY_ROWS).over(time_ordered_window(rows, partition))
    )
    rolling_specs = [
        RollingSpec("actual", "_mean", "volatility_lag48", DAY_ROWS),
        RollingSpec("actual", "_older_mean", "_older_std", 2 * DAY_ROWS),
    ]
    score = zscore("_actual", "_mean", "volatility_lag48")
    features = {
        "zscore_lag48": score,
        "trend_dev_lag48": col("_actual") - col("_mean"),
        "anomaly_lag48": is_anomaly(score).cast("byte"),
        "mean_diff_lag48": col("_mean") - col("_older_mean"),
        "is_peak": clock.is_peak().cast("byte"),
        "is_winter": clock.is_winter().cast("byte"),
    }
    with_rolling = add_rolling(lagged, partition, rolling_specs)
    return with_rolling.withColumns(features).drop(
        "_actual", "_mean", "_older_mean", "_older_std"
    )


def all_features_step(rows: DataFrame, partition: Sequence[str]) -> DataFrame:
    """Compute both the standard and regime features. Requires a lookback of `REGIME_LOOKBACK_ROWS` rows."""
    return regime_step(feature_step(rows, partition), partition)


def add_same_time_features(wide: DataFrame, layout: Layout) -> DataFrame:
    """Add the `SAME_TIME_FEATURES`, flagging rows where a gap means `lag_48` is not exactly 24 hours earlier."""

    def flag_shifted_lags(rows: DataFrame, partition: Sequence[str]) -> DataFrame:
        lagged_start_time = lag("start_time", DAY_ROWS).over(
            time_ordered_window(rows, partition)
        )
        is_shifted = clock.seconds_between(lagged_start_time, "start_time") != clock.DAY
        return rows.withColumn("row_lag_shifted", coalesce(is_shifted, lit(False)))

    flagged = apply_row_windows(wide, layout, flag_shifted_lags, before=DAY_ROWS)
    return apply_period_windows(
        layout.staged(flagged), layout, _same_time_step, before=WEEK_ROWS
    )


def _same_time_step(rows: DataFrame, partition: Sequence[str]) -> DataFrame:
    slot_window = Window.partitionBy(*partition).orderBy(SLOT)
    same_time_window = Window.partitionBy(*partition, "_time_of_day").orderBy(SLOT)
    past_week = same_time_window.rangeBetween(-WEEK_ROWS, -DAY_ROWS)
    has_min_values = count("actual").over(past_week) >= MIN_SAME_TIME_VALUES

    def lag_by_days(value: Column, days: int) -> Column:
        return F.max(value).over(
            same_time_window.rangeBetween(-days * DAY_ROWS, -days * DAY_ROWS)
        )

    features = {
        "lag_30m": F.max("actual").over(slot_window.rangeBetween(-1, -1)),
        "lag_24h": lag_by_days(col("actual"), 1),
        "lag_48h": lag_by_days(col("actual"), 2),
        "error_24h": lag_by_days(forecast_error(), 1),
        "same_time_mean": when(has_min_values, avg("actual").over(past_week)),
        "same_time_std": when(has_min_values, stddev_samp("actual").over(past_week)),
    }
    return (
        rows.withColumn("_time_of_day", pmod(SLOT, DAY_ROWS))
        .withColumns(features)
        .drop("_time_of_day")
    )

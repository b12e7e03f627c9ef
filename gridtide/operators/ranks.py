"""Exact order statistics: percentiles and rank correlations.

A short series is sorted within a single task. A long series is aggregated to counts per distinct value, which are
accumulated within narrow value buckets and then across buckets, so that no task sorts the entire series.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile,
    rank,
    sqrt,
    when,
)

from gridtide.functions.statistics import sample_std
from gridtide.operators.joins import null_safe_join, salt
from gridtide.operators.layout import Layout
from gridtide.operators.reshape import named, stack_rows
from gridtide.sources.files import materialize

MIN_PAIRS = 3

Pairs = Mapping[str, tuple[str, str]]
"""Maps each test name to the two columns to correlate."""


def describe(
    df: DataFrame, layout: Layout, group_cols: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Compute `n`, `mean`, `std`, `min`, `max` and exact `percentiles` of `value` per series and group.

    Nulls are ignored. Percentiles interpolate linearly between the two nearest values.
    """
    keys = [*layout.keys, *group_cols]
    summary_aggs = named(
        {
            "n": count("value"),
            "mean": avg("value"),
            "std": sample_std("value"),
            "min": F.min("value"),
            "max": F.max("value"),
        }
    )

    def describe_short_series(series_df: DataFrame) -> DataFrame:
        percentiles = percentile("value", list(quantiles)).alias("percentiles")
        return layout.deal(series_df).groupBy(*keys).agg(*summary_aggs, percentiles)

    def describe_long_series(series_df: DataFrame) -> DataFrame:
        counts = (
            series_df.dropna(subset=["value"])
            .groupBy(*keys, "value")
            .agg(count("*").alias("weight"))
        )
        percentiles = array(*map(_interpolate_percentile, quantiles)).alias(
            "percentiles"
        )
        percentiles_df = (
            _add_cumulative_weights(counts, keys).groupBy(*keys).agg(percentiles)
        )
        return null_safe_join(
            series_df.groupBy(*keys).agg(*summary_aggs), percentiles_df, keys, "left"
        )

    return layout.route(
        df.select(*keys, "value", "start_time"),
        describe_short_series,
        describe_long_series,
    )


def spearman(
    df: DataFrame,
    layout: Layout,
    pairs: Pairs,
    low_cardinality_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute `n` and Spearman's `rho` per series and `test_name`, dropping rows with a null in any paired column.

    Ties get their average rank. `rho` is null with fewer than three rows or if either column is constant.
    `low_cardinality_cols`, such as hours, are ranked from value counts instead of a row sort, with the same result.
    """
    columns = list(dict.fromkeys(column for pair in pairs.values() for column in pair))
    group_cols = [column for column in columns if column in low_cardinality_cols]
    sort_cols = [column for column in columns if column not in low_cardinality_cols]
    factor_pairs = dict.fromkeys(
        pair for x, y in pairs.values() for pair in ((x, x), (x, y), (y, y))
    )
    product_cols = {
        pair: f"_product_{i}"
        for i, pair in enumerate(factor_pairs)
        if set(pair).issubset(sort_cols)
    }

    def sum_of_products(a: str, b: str) -> Column:
        if (a, b) in product_cols:
            return F.sum(product_cols[a, b])
        return F.sum(
            col(a)
            * col(b)
            * (col("weight") if a in group_cols and b in group_cols else 1)
        )

    def min_rank(column: str) -> Column:
        return F.min(column if column in group_cols else f"_lowest_{column}")

    def correlate_short_series(series_df: DataFrame) -> DataFrame:
        """Correlate ranks after grouping by the low-cardinality columns and summing the other columns' ranks."""
        ranks = {}
        rank_aggs = {
            name: F.sum(col(a) * col(b)) for (a, b), name in product_cols.items()
        }
        for column in sort_cols:
            window = Window.partitionBy(*layout.keys).orderBy(column)
            ranks[column] = (rank().over(window) + count("*").over(window)) / 2.0
            rank_aggs |= {column: F.sum(column), f"_lowest_{column}": F.min(column)}
        ranked = layout.deal(series_df).select(*layout.keys, *group_cols, *named(ranks))
        grouped = ranked.groupBy(*layout.keys, *group_cols).agg(
            count("*").alias("weight"), *named(rank_aggs)
        )
        grouped = grouped.withColumns(
            {
                column: _weighted_average_rank(layout.keys, column)
                for column in group_cols
            }
        )
        rhos = {
            f"rho_{i}": _rank_correlation(x, y, sum_of_products, min_rank)
            for i, (x, y) in enumerate(pairs.values())
        }
        totals = grouped.groupBy(*layout.keys).agg(
            F.sum("weight").alias("n"), *named(rhos)
        )
        test_rows = (
            {"test_name": name, "n": col("n"), "rho": col(rho)}
            for name, rho in zip(pairs, rhos)
        )
        return stack_rows(totals, layout.keys, test_rows)

    return layout.route(
        df.dropna(subset=columns),
        correlate_short_series,
        partial(spearman_across_tasks, keys=layout.keys, pairs=pairs),
    )


def spearman_across_tasks(
    complete: DataFrame, keys: Sequence[str], pairs: Pairs
) -> DataFrame:
    """Compute `spearman` for groups of any size. The paired columns must not contain nulls."""
    pair_counts = materialize(_count_pairs(complete, keys, pairs))
    return _correlate_ranked_pairs(
        _rank_pair_counts_salted(pair_counts, [*keys, "test"]), keys, pairs
    )


def spearman_low_cardinality(
    complete: DataFrame, keys: Sequence[str], pairs: Pairs
) -> DataFrame:
    """Compute `spearman` for groups of any size. Requires non-null, low-cardinality columns, such as bins."""
    ranks = {
        f"{side}_rank": _weighted_average_rank([*keys, "test"], side)
        for side in ("x", "y")
    }
    return _correlate_ranked_pairs(
        _count_pairs(complete, keys, pairs).withColumns(ranks), keys, pairs
    )


def _weighted_average_rank(group_cols: Sequence[str], column: str) -> Column:
    """Return a value's average rank within its group, where each row represents `weight` observations."""
    window = Window.partitionBy(*group_cols).orderBy(column)
    tie_count = F.sum("weight").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return F.sum("weight").over(window) - (tie_count - 1) / 2.0


def _count_pairs(complete: DataFrame, keys: Sequence[str], pairs: Pairs) -> DataFrame:
    """Count each distinct (`x`, `y`) pair as `weight`, per group and `test` index."""
    test_rows = (
        {"test": index, "x": col(x).cast("double"), "y": col(y).cast("double")}
        for index, (x, y) in enumerate(pairs.values())
    )
    return (
        stack_rows(complete, keys, test_rows)
        .groupBy(*keys, "test", "x", "y")
        .agg(count("*").alias("weight"))
    )


def _rank_pair_counts_salted(
    pair_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add `x_rank` and `y_rank`, salting each side by the other to avoid skew on hot keys such as flag values."""
    ranked = pair_counts = pair_counts.withColumns(
        {"x_salt": salt("y"), "y_salt": salt("x")}
    )
    for side in ("x", "y"):
        grouped = pair_counts.groupBy(
            *group_cols, col(side).alias("value"), f"{side}_salt"
        )
        average_rank = col("below") + (col("ties") + 1) / 2.0
        ranks = _add_cumulative_weights(
            grouped.agg(F.sum("weight").alias("weight")), group_cols
        ).select(
            *group_cols,
            col("value").alias(side),
            f"{side}_salt",
            average_rank.alias(f"{side}_rank"),
        )
        ranked = null_safe_join(
            ranked, ranks.hint("merge"), [*group_cols, side, f"{side}_salt"]
        )
    return ranked


def _correlate_ranked_pairs(
    ranked: DataFrame, keys: Sequence[str], pairs: Pairs
) -> DataFrame:
    rho = _rank_correlation(
        "x_rank", "y_rank", lambda a, b: F.sum(col(a) * col(b) * col("weight")), F.min
    )
    totals = ranked.groupBy(*keys, "test").agg(
        F.sum("weight").alias("n"), rho.alias("rho")
    )
    return totals.select(
        *keys, lit(list(pairs))[col("test")].alias("test_name"), "n", "rho"
    )


def _value_bucket() -> Column:
    """Return a log-scale bucket ID that is non-decreasing in `value`. Each bucket spans about 0.1% of the value."""
    value = col("value")
    magnitude = floor(log(F.abs(value)) * 1000) + 1_000_000
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _add_cumulative_weights(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the summed `weight` of rows with a smaller `value` (`below`), an equal one (`ties`) and any (`total`)."""
    bucketed = counts.withColumn("range", _value_bucket())
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        bucketed.groupBy(*group_cols, "range")
        .agg(F.sum("weight").alias("weight"))
        .select(
            *group_cols,
            "range",
            (F.sum("weight").over(group_window.orderBy("range")) - col("weight")).alias(
                "below"
            ),
            F.sum("weight").over(group_window).alias("total"),
        )
    )
    bucket_window = Window.partitionBy(*group_cols, "range").orderBy("value")
    tie_count = F.sum("weight").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    count_below = col("below") + F.sum("weight").over(bucket_window) - tie_count
    with_offsets = null_safe_join(
        bucketed, offsets.hint("shuffle_hash"), [*group_cols, "range"]
    )
    return with_offsets.withColumns({"below": count_below, "ties": tie_count})


def _interpolate_percentile(share: float) -> Column:
    position = share * (col("total") - 1)
    lower = F.max(when(col("below") <= floor(position), col("value")))
    upper = F.max(when(col("below") <= ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def _rank_correlation(
    x: str,
    y: str,
    sum_of_products: Callable[[str, str], Column],
    min_rank: Callable[[str], Column],
) -> Column:
    """Build an aggregate for Pearson's correlation of average ranks, over rows representing `weight` observations.

    The mean rank is known and rank products are multiples of 0.25, so the sums have no rounding error until
    they are very large, and perfect or zero correlation evaluates to exactly 1, -1 or 0.
    """
    n = F.sum("weight")
    mean_rank = (n + 1) / 2.0

    def comoment(a: str, b: str) -> Column:
        return sum_of_products(a, b) - mean_rank * mean_rank * n

    is_defined = (
        (n >= MIN_PAIRS) & (min_rank(x) < mean_rank) & (min_rank(y) < mean_rank)
    )
    rho = comoment(x, y) / sqrt(comoment(x, x) * comoment(y, y))
    return when(is_defined, greatest(least(rho, lit(1.0)), lit(-1.0)))

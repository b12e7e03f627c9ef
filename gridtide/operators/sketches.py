"""Approximate statistics across all areas, using fixed-size sketches that are merged across tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from gridtide.functions.clock import utc_month_start
from gridtide.operators.joins import lookup_join
from gridtide.operators.ranks import Pairs, spearman_low_cardinality
from gridtide.sources.files import materialize

# A percentile's rank error is at most 0.1% of the row count.
PERCENTILE_ACCURACY = 1_000
# Distinct counts are exact up to 2**14, with a relative standard error of 0.8% beyond.
DISTINCT_SKETCH_BITS = 14
# Values are ranked by binning them, with 2**8 - 1 percentiles as the bin edges.
RANK_BITS = 8


def estimate_percentiles(
    df: DataFrame, group_cols: Sequence[Column | str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact count `n` of `value` and an estimate of each named percentile, per group."""
    estimates = percentile_approx(
        "value", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    percentiles = [estimates[index].alias(name) for index, name in enumerate(quantiles)]
    return df.groupBy(*group_cols).agg(count("value").alias("n"), *percentiles)


def estimate_coverage(publications: DataFrame) -> DataFrame:
    """Compute the exact row count and approximate distinct counts of periods and versions, per feed and month.

    A theta sketch keeps the smallest hashes, so the estimates are unaffected by duplicates or row order.
    """

    def estimate_distinct(*columns: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*columns), DISTINCT_SKETCH_BITS)
        )

    return (
        publications.dropna(subset=["start_time"])
        .groupBy("series", "kind", utc_month_start().alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct("area_id", "start_time").alias("approx_periods"),
            estimate_distinct("area_id", "start_time", "publish_time").alias(
                "approx_versions"
            ),
        )
    )


def estimate_rank_correlation(
    complete: DataFrame,
    group_cols: Sequence[str],
    pairs: Pairs,
    continuous_cols: Sequence[str],
) -> DataFrame:
    """Estimate Spearman's `rho` per group to within 0.01, shuffling only the counts of bin pairs.

    Each of `continuous_cols` is replaced by its quantile bin within the group; the other paired columns must have
    low cardinality. A value equal to a bin edge gets its own bin, so heavily tied values stay exact.
    """
    n_bins = 2**RANK_BITS
    quantiles = [index / n_bins for index in range(1, n_bins)]
    bin_edges = complete.groupBy(*group_cols).agg(
        *(
            percentile_approx(name, quantiles, 4 * PERCENTILE_ACCURACY).alias(
                f"{name}_edges"
            )
            for name in continuous_cols
        )
    )
    binned = lookup_join(complete, materialize(bin_edges), group_cols).withColumns(
        {f"{name}_bin": lit(0) for name in continuous_cols}
    )

    def get_edge(name: str, offset: int) -> Column:
        return get(f"{name}_edges", col(f"{name}_bin") + offset)

    # Count the edges below each value with a binary search, using one projection per iteration.
    for stride in (2**bit for bit in reversed(range(RANK_BITS))):
        binned = binned.withColumns(
            {
                f"{name}_bin": col(f"{name}_bin")
                + when(get_edge(name, stride - 1) < col(name), stride).otherwise(0)
                for name in continuous_cols
            }
        )
    bins = {
        name: 2 * col(f"{name}_bin")
        + get_edge(name, 0).eqNullSafe(col(name)).cast("int")
        for name in continuous_cols
    }
    return spearman_low_cardinality(binned.withColumns(bins), group_cols, pairs)

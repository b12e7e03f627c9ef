"""Aggregate feeds that are reported by component (fuel or zone) to area level."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    lit,
    max_by,
    size,
    struct,
    zeroifnull,
)

from gridtide.columns import SERIES
from gridtide.operators.joins import null_safe_join
from gridtide.operators.revisions import latest_publications


@dataclass(frozen=True)
class ComponentSpec:
    """Column names for a component feed: its keys, the component name and value, and the output component count."""

    keys: tuple[str, ...]
    part: str
    value: str
    n_parts: str

    @property
    def period(self) -> list[str]:
        return [*self.keys, "start_time"]

    @property
    def publication(self) -> list[str]:
        return [*self.period, "publish_time"]


FUELS = ComponentSpec(("area_id",), "fuel_type", "generation_mw", "n_fuels")
ZONES = ComponentSpec(SERIES, "zone_code", "value_mw", "n_zones")


def dated_parts(rows: DataFrame, feed: ComponentSpec) -> DataFrame:
    """Keep rows with both `publish_time` and `start_time`, which are required to identify a publication."""
    return rows.dropna(subset=["publish_time", "start_time"]).select(
        *feed.publication, feed.part, feed.value
    )


def deduplicate_components(rows: DataFrame, feed: ComponentSpec) -> DataFrame:
    """Drop exact duplicates, which come from repeated deliveries."""
    return dated_parts(rows, feed).distinct()


def newest_parts(rows: DataFrame, feed: ComponentSpec) -> DataFrame:
    """Return the distinct rows of each period's latest publication, the only state that incremental totals need."""
    parts = dated_parts(rows, feed)
    latest_times = parts.groupBy(*feed.period).agg(
        F.max("publish_time").alias("publish_time")
    )
    return null_safe_join(
        parts.distinct(), latest_times.hint("merge"), feed.publication, "left_semi"
    )


def publication_totals(parts: DataFrame, feed: ComponentSpec) -> DataFrame:
    """Sum each publication into `value_mw` (0 if all values are null) and count its distinct non-null components.

    An area has few fuels or zones, so the count uses `collect_set` to avoid an extra shuffle.
    """
    component_count = size(collect_set(feed.part)).cast("long").alias(feed.n_parts)
    return parts.groupBy(*feed.publication).agg(
        zeroifnull(F.sum(feed.value)).alias("value_mw"), component_count
    )


def latest_totals(rows: DataFrame, feed: ComponentSpec) -> DataFrame:
    """Return the total of each period's latest publication, even if it has fewer components than an earlier one."""
    return latest_publications(
        publication_totals(deduplicate_components(rows, feed), feed), feed.keys
    )


def find_partial_revisions(rows: DataFrame, feed: ComponentSpec) -> DataFrame:
    """Find periods whose latest publication is missing components, and the total with those forward-filled."""
    latest_per_component = (
        deduplicate_components(rows.dropna(subset=[feed.part]), feed)
        .groupBy(*feed.publication, feed.part)
        .agg(zeroifnull(F.sum(feed.value)).alias("total"))
        .groupBy(*feed.period, feed.part)
        .agg(
            F.max("publish_time").alias("publish_time"),
            max_by("total", "publish_time").alias("total"),
        )
    )
    periods = latest_per_component.groupBy(*feed.period).agg(
        F.max("publish_time").alias("publish_time"),
        collect_list(struct("publish_time", "total")).alias("parts"),
        F.sum("total").alias("carried_total_mw"),
    )
    latest_components = F.filter(
        "parts", lambda x: x["publish_time"] == col("publish_time")
    )
    n_missing = (size("parts") - size(latest_components)).cast("long")
    return periods.filter(n_missing > 0).select(
        *feed.publication,
        n_missing.alias(f"{feed.n_parts}_missing"),
        aggregate(latest_components, lit(0.0), lambda acc, x: acc + x["total"]).alias(
            "latest_total_mw"
        ),
        "carried_total_mw",
    )

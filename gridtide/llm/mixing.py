"""Mix sources to target weights by allocating token budgets over a domain, language and source hierarchy."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from gridtide.llm.frames import WORD, pack_row, unpack_row
from gridtide.sources.files import materialize

LEVELS = 3


@dataclass(frozen=True)
class Weights:
    """Relative weights of sibling nodes at one level of the hierarchy. Unlisted and null names default to `other`."""

    named: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf") for weight in (*self.named.values(), self.other)
        ):
            raise ValueError("Weights must be finite and not negative")

    def of(self, name: Column) -> Column:
        return _lookup_or_default(self.named, name, self.other).cast("double")


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture: a total budget of `tokens` (default: the corpus size), with at most `max_epochs` per source.

    `domain_of` maps sources to domains. Unlisted and null sources default to `other_domain`.
    """

    domains: Weights = Weights()
    languages: Weights = Weights()
    sources: Weights = Weights()
    domain_of: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "web"
    tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs <= 0 or (self.tokens or 0) < 0:
            raise ValueError("max_epochs must be positive and tokens not negative")

    def leaf(self) -> Column:
        """Return a document's path in the hierarchy as a [domain, language, source] array."""
        return array(
            _lookup_or_default(self.domain_of, col("source"), self.other_domain),
            "lang",
            "source",
        )

    def weight(self, path: Column, level: int) -> Column:
        return (self.domains, self.languages, self.sources)[level].of(path[level])


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning one row per document and epoch with `domain`, `n_tokens` and `epoch` added.

    Each leaf is repeated for as many full epochs (numbered from 0) as its budget allows. The remainder is taken
    from the next epoch in seeded random order, up to and including the document that reaches the budget.
    `tokens` gives a document's token count and defaults to the word count of the full text.

    A null language or source forms its own group. Documents without tokens, such as null and empty texts, are
    never sampled. Duplicate rows each count towards the budget and are sampled together. Null ids are allowed,
    and empty input gives empty output. The result is independent of partitioning, and texts are shuffled only
    if there are too many leaves to broadcast.
    """
    token_count = (regexp_count("text", lit(WORD)) if tokens is None else tokens).cast(
        "long"
    )
    non_empty_docs = docs.filter(
        col("text").rlike(WORD) if tokens is None else token_count > 0
    )
    packed = pack_row(
        non_empty_docs,
        leaf=config.leaf(),
        identity=xxhash64("doc_id", "text"),
        tokens=token_count,
    )
    doc_sizes = materialize(packed.drop("row"))
    plan = materialize(
        compute_leaf_budgets(doc_sizes, config).selectExpr(
            "leaf",
            "documents",
            "budget div supply AS epochs",
            "budget % supply AS rest",
        )
    )
    rank = xxhash64(lit(config.seed), "epochs", "identity")
    cutoffs = _find_cutoff_ranks(doc_sizes.join(plan, "leaf").withColumn("rank", rank))
    plan = materialize(plan.select("leaf", "epochs").join(cutoffs, "leaf", "left"))
    num_epochs = col("epochs") + when(rank <= col("last_rank"), 1).otherwise(0)
    sampled = packed.join(plan, "leaf").withColumn(
        "epoch", explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
    )
    return unpack_row(
        sampled,
        domain=col("leaf")[0],
        n_tokens=col("tokens"),
        epoch=col("epoch").cast("int"),
    )


def compute_leaf_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's `documents`, available tokens (`supply`) and `budget` from `leaf` and `tokens` columns.

    A node's capacity is the sum of its leaves' capacities. A shortfall is therefore redistributed to the closest
    nodes with spare capacity, and changes an ancestor's share only when that ancestor's entire subtree is
    exhausted. Leaves with a zero weight anywhere on their path are excluded.
    """
    leaves = materialize(
        doc_sizes.groupBy("leaf").agg(
            count("*").alias("documents"), F.sum("tokens").alias("supply")
        )
    )
    has_weight = (
        least(*(config.weight(col("leaf"), level) for level in range(LEVELS))) > 0
    )
    capacities = leaves.filter(has_weight).withColumn(
        "capacity", floor(col("supply") * config.max_epochs)
    )
    total_budget = (
        F.sum("supply") if config.tokens is None else lit(config.tokens).cast("long")
    )
    budgets = leaves.groupBy(F.slice("leaf", 1, 0).alias("node")).agg(
        total_budget.alias("budget")
    )
    for level in range(LEVELS):
        children = (
            capacities.groupBy(
                F.slice("leaf", 1, level).alias("parent"),
                F.slice("leaf", 1, level + 1).alias("node"),
            )
            .agg(F.sum("capacity").alias("capacity"))
            .withColumn("weight", config.weight(col("node"), level))
        )
        budgets = _allocate_budget(
            children.join(budgets.withColumnRenamed("node", "parent"), "parent")
        )
    return leaves.join(budgets.withColumnRenamed("node", "leaf"), "leaf")


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's `budget` into integer token counts by `weight`, capping each child at its `capacity`.

    Sorting by capacity per unit weight puts the capped children first. They are allocated their full capacity,
    and the others share the remaining budget.
    """
    budget = col("budget")
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "node")

    def window_sum(value: Column, frame_end: int = Window.unboundedFollowing) -> Column:
        return coalesce(
            F.sum(value).over(
                sibling_window.rowsBetween(Window.unboundedPreceding, frame_end)
            ),
            lit(0),
        )

    fair_share = (
        (budget - window_sum(capacity, -1))
        * weight
        / greatest(window_sum(weight) - window_sum(weight, -1), weight)
    )
    is_capped = col("short")
    remaining = budget - window_sum(when(is_capped, capacity))
    uncapped_weight = when(~is_capped, weight)

    def cumulative_allocation(frame_end: int) -> Column:
        return F.round(
            remaining
            * try_divide(
                window_sum(uncapped_weight, frame_end), window_sum(uncapped_weight)
            )
        ).cast("long")

    allocation = when(is_capped, capacity).otherwise(
        least(cumulative_allocation(0) - cumulative_allocation(-1), capacity)
    )
    return children.withColumn("short", capacity <= fair_share).select(
        "node", allocation.alias("budget")
    )


def _find_cutoff_ranks(ranked: DataFrame) -> DataFrame:
    """Find the `last_rank` of each leaf's shortest prefix with at least `rest` tokens.

    To avoid sorting a whole leaf, its n documents are binned by rank into about sqrt(n) bins, and only the bin
    containing the cutoff is searched. A task therefore processes about sqrt(n) rows per leaf.
    """
    shift = (63 - log2("documents") / 2).cast("int")
    binned = ranked.filter("rest > 0").withColumn(
        "bin", call_function("shiftright", col("rank"), shift)
    )
    cutoff_bins = materialize(_find_cumulative_cutoff(binned, "bin"))
    cutoffs = _find_cumulative_cutoff(
        binned.drop("rest").join(cutoff_bins, ["leaf", "bin"]), "rank"
    )
    return cutoffs.select("leaf", col("rank").alias("last_rank"))


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value where each leaf's running token total reaches `rest`.

    The returned `rest` is the budget remaining just before that value.
    """
    token_totals = df.groupBy("leaf", "rest", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("tokens")
    remaining_budgets = token_totals.withColumn("rest", col("rest") - preceding_tokens)
    return remaining_budgets.filter("rest BETWEEN 1 AND tokens").select(
        "leaf", order_col, "rest"
    )


def _lookup_or_default(mapping: Mapping, key: Column, default: float | str) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(map_col, key), lit(default))

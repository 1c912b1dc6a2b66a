"""Sample a corpus to target mixture weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domain, language and source. Each node splits
its budget among its children by weight. Budget beyond a child's capacity is redistributed to its
siblings, and moves up the tree only when all siblings are at capacity. Each leaf then samples its
documents in seeded random order, one epoch at a time, until its budget is exhausted.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ridetally.llm.corpus import unique_column_name
from ridetally.operators.bands import BAND, Bands
from ridetally.operators.joins import broadcast_if_small
from ridetally.workspace import stage, stage_with_cleanup

BAND_DOCUMENTS = 1024


@dataclass(frozen=True)
class Recipe:
    """Target weights and token budget for a data mixture.

    ``weights`` maps each hierarchy column, from the top down, to the weights of its values. A key
    is either a value or a full path such as ``("web", "en")``, which takes precedence. Weights are
    normalised over the siblings present in the data. Unlisted values, including null, get
    ``default_weight``. A weight of 0 always excludes a branch.

    The budget is ``total_tokens`` and defaults to the corpus token count. No document is sampled
    more than ``max_epochs`` times, so a corpus that is too small falls short of the budget.
    """

    weights: Mapping[str, Mapping[str | tuple | None, float]]
    total_tokens: int | None = None
    max_epochs: int = 2
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = chain(
            [self.default_weight], *(level.values() for level in self.weights.values())
        )
        if not self.weights or not all(math.isfinite(w) and w >= 0 for w in weights):
            raise ValueError(
                "A recipe needs a level, and finite weights that are not negative."
            )
        if self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "A recipe needs an epoch or more, and a budget that is not negative."
            )


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words as a cheap token estimate. Null counts as 0."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("long")


def plan_budgets(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Return the hierarchy columns, ``documents``, ``tokens`` and ``budget`` for each leaf."""
    budgets = _allocate_budgets(_document_token_counts(docs, recipe, tokens), recipe)
    levels = [
        col("leaf")[depth].alias(level) for depth, level in enumerate(recipe.weights)
    ]
    return budgets.select(*levels, "documents", "tokens", "budget")


def mix_documents(
    docs: DataFrame,
    recipe: Recipe,
    tokens: Column | None = None,
    band_documents: int = BAND_DOCUMENTS,
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, keeping all input columns.

    ``tokens`` is the per-document token count and defaults to :func:`word_count`. Whole documents
    are sampled while any budget remains, so a leaf exceeds its budget by less than one document.
    The result depends on the seed, but not on the input partitioning.

    Null is treated as a regular hierarchy value. Null or empty texts and null or negative counts
    contribute zero tokens, and leaves without tokens are excluded. Rows in a leaf with the same id,
    including null, are sampled together. An existing ``epoch`` column is replaced, and empty input
    returns no rows.

    Only ids and counts are shuffled. They are aggregated to one cutoff per leaf, which is joined
    back without shuffling the documents.
    """
    cutoff_name = unique_column_name(docs, "stop")

    def compute_leaf_cutoffs() -> DataFrame:
        token_counts = stage(_document_token_counts(docs, recipe, tokens))
        budgets = stage(_allocate_budgets(token_counts, recipe))
        leaf_cutoffs = _epoch_cutoffs(
            token_counts, budgets, recipe.seed, band_documents
        )
        return leaf_cutoffs.select(struct("*").alias(cutoff_name))

    cutoff = col(cutoff_name)
    epochs = col(cutoff_name)["full_epochs"]
    copies = epochs + when(
        _epoch_sort_key(recipe.seed, epochs) <= cutoff["last_turn"], 1
    ).otherwise(0)
    cutoffs = broadcast_if_small(
        stage_with_cleanup(docs.sparkSession, compute_leaf_cutoffs)
    )
    return (
        docs.join(cutoffs, _leaf_path(recipe) == cutoff["leaf"])
        .withColumn("epoch", explode(when(copies > 0, sequence(lit(0), copies - 1))))
        .drop(cutoff_name)
    )


def _leaf_path(recipe: Recipe) -> Column:
    return array(*[col(level).cast("string") for level in recipe.weights])


def _epoch_sort_key(seed: int, epoch: Column) -> Column:
    """Return a non-negative 63-bit hash that orders documents within an epoch."""
    return shiftrightunsigned(xxhash64(lit(seed), epoch, "doc_id"), 1)


def _document_token_counts(
    docs: DataFrame, recipe: Recipe, tokens: Column | None
) -> DataFrame:
    n_tokens = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    return docs.select(
        "doc_id", _leaf_path(recipe).alias("leaf"), n_tokens.alias("tokens")
    )


def _allocate_budgets(token_counts: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate budgets top-down, capping each node at the total capacity of its leaves."""
    leaves = token_counts.groupBy("leaf").agg(
        count("*").alias("documents"), F.sum("tokens").alias("tokens")
    )
    depths = range(1, len(recipe.weights) + 1)
    weights = array(*[_weight(recipe, depth) for depth in depths])
    capacity = when(
        array_min(weights) > 0, col("tokens") * recipe.max_epochs
    ).otherwise(0)
    leaves = stage(leaves.withColumns({"weights": weights, "capacity": capacity}))
    corpus_tokens, total_capacity = leaves.agg(
        F.sum("tokens"), F.sum("capacity")
    ).first()
    target = corpus_tokens if recipe.total_tokens is None else recipe.total_tokens
    allocations = None
    for depth in depths:
        nodes = (
            leaves.filter("capacity > 0")
            .groupBy(F.slice("leaf", 1, depth).alias("path"))
            .agg(F.sum("capacity"), F.max(element_at("weights", depth)))
            .toDF("path", "capacity", "weight")
            .withColumn("parent", F.slice("path", 1, depth - 1))
        )
        if allocations is None:
            nodes = nodes.withColumn(
                "available", lit(min(target or 0, total_capacity or 0))
            )
        else:
            nodes = nodes.join(allocations.toDF("parent", "available"), "parent")
        allocations = _allocate_sibling_budgets(nodes)
    return leaves.join(allocations.toDF("leaf", "budget"), "leaf", "left").select(
        "leaf", "documents", "tokens", zeroifnull("budget").alias("budget")
    )


def _weight(recipe: Recipe, depth: int) -> Column:
    level_weights = list(recipe.weights.values())[depth - 1]
    by_path, by_value = [], []
    for key, weight in level_weights.items():
        if isinstance(key, tuple):
            path = lit(list(key)).cast("array<string>")
            by_path.append(when(F.slice("leaf", 1, depth) == path, float(weight)))
        else:
            by_value.append(
                when(element_at("leaf", depth).eqNullSafe(key), float(weight))
            )
    return coalesce(*by_path, *by_value, lit(float(recipe.default_weight)))


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Return each ``path`` with its integer share of the parent's ``available`` budget.

    Uses weighted water-filling: siblings saturate in order of capacity per unit weight. Assuming
    all earlier siblings are saturated gives a candidate level, in tokens per unit weight, for the
    rest, and the highest candidate is the actual level. Rounding the cumulative sum rather than
    each share keeps the total exact.
    """
    capacity = col("capacity")
    weight = col("weight")
    share = col("part")
    siblings = Window.partitionBy("parent")
    ordered_window = siblings.orderBy(capacity / weight, "path")
    prefix_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    suffix_window = siblings.orderBy(desc(capacity / weight), desc("path")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining = col("available") - (F.sum(capacity).over(prefix_window) - capacity)
    return (
        nodes.withColumn("level", remaining / F.sum(weight).over(suffix_window))
        .withColumn("part", least(capacity, F.max("level").over(siblings) * weight))
        .withColumn("through", F.round(F.sum(share).over(prefix_window)).cast("long"))
        .select("path", col("through") - lag("through", 1, 0).over(ordered_window))
    )


def _epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int, band_documents: int
) -> DataFrame:
    """Return each leaf's ``full_epochs`` and the cutoff key of its partial epoch, ``last_turn``.

    Each leaf's sort keys are range-partitioned into bands of about ``band_documents`` documents.
    Band totals identify the band in which the budget runs out, so only that band is sorted.
    """
    leaves = budgets.filter("budget > 0").select(
        "leaf",
        expr("budget DIV tokens").cast("int").alias("full_epochs"),
        (col("budget") % col("tokens")).alias("remainder"),
        ceil(col("documents") / band_documents).alias("bands"),
    )
    banded_docs = (
        token_counts.join(broadcast_if_small(leaves), "leaf")
        .withColumn("turn", _epoch_sort_key(seed, col("full_epochs")))
        .withColumn(BAND, floor(col("turn") / float(1 << 63) * col("bands")))
    )
    bands, remaining = Bands(["leaf"]), col("left")
    cutoff_bands = (
        banded_docs.groupBy(*bands.columns, "remainder")
        .agg(F.sum("tokens").alias("total"))
        .withColumn("left", col("remainder") - bands.carried_in("total"))
        .filter((remaining > 0) & (remaining <= col("total")))
        .select(*bands.columns, "left")
    )
    cutoff_keys = (
        banded_docs.join(broadcast_if_small(stage(cutoff_bands)), bands.columns)
        .groupBy(*bands.columns, "left", "turn")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("spent", bands.sum_before("tokens", "turn"))
        .filter(col("spent") < remaining)
        .groupBy("leaf")
        .agg(F.max("turn").alias("last_turn"))
    )
    return leaves.select("leaf", "full_epochs").join(cutoff_keys, "leaf", "left")

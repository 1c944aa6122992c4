"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents in a seeded random order, traversed once per epoch. A
document's virtual finish time is its source's cumulative word count, including that document,
divided by the source's target. Sorting by finish time interleaves the sources proportionally,
and the mix is the prefix of that ordering that fits the budget.

Both cumulative sums run over sorted ranges, so no source has to fit in a single task. Sources are
also stored in a DataFrame, so there can be as many sources as documents.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.llm.documents import (
    document_key,
    prepare_rows_for_join,
    sanitised_text,
    extract_words,
)
from txgate.operators.joins import salted_join
from txgate.operators.running import with_running_aggregates, total
from txgate.sources.workspace import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. A None key matches the null source."""
    _validate_weights([*weights.values(), default])

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return sources_df.withColumn(
            "weight", F.coalesce(*weight_exprs, F.lit(default))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    _validate_weights(weights)

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_running_aggregates(
            sources_df, {"rank": total(F.lit(1))}, [F.col("source").asc_nulls_last()]
        )
        weight = F.array(*map(F.lit, weights))[(F.col("rank") - 1) % len(weights)]
        return ranked_df.withColumn("weight", weight).drop("rank")

    return add_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be given, finite and not negative")


@dataclass(frozen=True)
class Recipe:
    """Settings for allocating `budget` times the corpus word count across sources by weight.

    Each target is capped at `max_epochs` times the source's word count, and any excess is
    redistributed to the other sources.
    """

    weigh: WeightFunction
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError("need budget >= 0 and max_epochs >= 1")


def plan_mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` per input row.

    Sizes are word counts, and `taken` is `size` times the number of `copies` in the mix. Documents
    are never truncated, and those with no words are never selected. Null is treated as a separate
    source. Duplicate rows are scheduled independently, and ids may be null or duplicated. Ties in
    finish time are broken by source name, so results are deterministic. Other columns are ignored,
    and empty input returns no rows.
    """
    return (
        _schedule_documents(docs, recipe)
        .groupBy("queue", "place", "key", "size", "source_size", "target")
        .agg(F.count_if("admitted").alias("copies"))
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "queue.source",
            "copies",
        )
    )


def mix_sources(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the zero-based `position`, `epoch` and `document` of each copy selected by `plan_mix`.

    `document` is a struct of all input columns. When sorted by position, every prefix of the mix
    also has the target proportions. Rows with the same id, text and source share one
    representative row.
    """
    selected_df = materialize(
        _schedule_documents(docs, recipe)
        .filter("admitted")
        .select(F.struct("key", "queue").alias("key"), "position", "epoch")
    )
    keyed_docs_df = prepare_rows_for_join(
        selected_df,
        docs,
        F.struct(document_key().alias("key"), _source_join_key().alias("queue")),
    )
    mixed_df = salted_join(selected_df, keyed_docs_df, ["key"], ["position"])
    return mixed_df.select("position", "epoch", F.col("row").alias("document"))


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _schedule_documents(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per document and epoch, with its finish-order `position` and `admitted` flag."""
    word_count = F.size(extract_words(sanitised_text())).cast("long")
    doc_sizes_df = materialize(
        docs.select(
            document_key().alias("key"),
            _source_join_key().alias("queue"),
            word_count.alias("size"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    targets_df, word_budget = _compute_source_targets(doc_sizes_df, recipe)
    random_order_df = with_running_aggregates(
        doc_sizes_df.withColumn("lot", F.xxhash64(F.lit(recipe.seed), "key")),
        {"words_so_far": total("size"), "place": total(F.lit(1))},
        ["lot", "key", "serial"],
        by=["queue"],
    )
    queued_df = materialize(
        salted_join(
            random_order_df, targets_df, ["queue"], ["serial"], weight="documents"
        ).drop("lot", "serial", "documents")
    )
    cumulative_words = F.col("epoch") * F.col("source_size") + F.col("words_so_far")
    doc_epochs_df = queued_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(recipe.max_epochs - 1)))
    ).withColumn(
        "finish", F.coalesce(F.try_divide(cumulative_words, "target"), F.lit(math.inf))
    )
    is_eligible = (F.col("size") > 0) & (F.col("target") > 0)
    interleaved_df = with_running_aggregates(
        doc_epochs_df,
        {"mixed_words": total("size"), "mixed_copies": total(is_eligible.cast("long"))},
        ["finish", "queue", "epoch", "place"],
    )
    return interleaved_df.withColumns(
        {
            "admitted": is_eligible & (F.col("mixed_words") <= word_budget),
            "position": F.col("mixed_copies") - 1,
        }
    )


def _compute_source_targets(
    doc_sizes_df: DataFrame, recipe: Recipe
) -> tuple[DataFrame, float]:
    """Return `documents`, `source_size` and `target` per source queue, and the total word budget."""
    source_totals_df = doc_sizes_df.groupBy(F.col("queue.source").alias("source")).agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources_df = materialize(recipe.weigh(source_totals_df))
    word_budget = recipe.budget * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    weight = F.col("weight").cast("double")
    cap = (F.col("source_size") * recipe.max_epochs).cast("double")
    words_per_weight = _solve_words_per_weight(
        sources_df.filter(weight > 0), weight, cap, word_budget
    )
    target = F.when(weight > 0, F.least(cap, weight * words_per_weight)).otherwise(0.0)
    columns = (
        _source_join_key().alias("queue"),
        "documents",
        "source_size",
        target.alias("target"),
    )
    return sources_df.select(*columns), word_budget


def _solve_words_per_weight(
    sources_df: DataFrame, weight: Column, cap: Column, word_budget: float
) -> float:
    """Solve for the words per unit of weight at which the capped allocations sum to the budget."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if uncapped_weight is None:
            return math.inf
        if num_capped <= prev_num_capped:
            return words_per_weight
        words_per_weight = (word_budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped

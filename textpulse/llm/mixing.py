"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

A mix is defined by three values per source: a target word count, a number of full epochs, and a cutoff on the seeded
sampling hash up to which documents get one extra copy. Applying it is a lookup join, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from textpulse.llm.words import word_count
from textpulse.operators.joins import LookupTable
from textpulse.operators.ordering import with_row_number, with_running_total
from textpulse.operators.staging import repartition_if_small, stage, stage_with_metrics

# Each source is sorted in 2 ** DRAW_BLOCK_BITS hash ranges, so no single task sorts an entire source.
DRAW_BLOCK_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. ``sources`` has one row per source and ``measured`` has one row per document."""

    sources: DataFrame
    measured: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``copies``."""
        sampled_words = (col("size") * col("copies")).alias("taken")
        return self._with_copies(self.measured).select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample the documents that the plan was built for, returning one row per allocated copy."""
        keyed_docs = docs.select(
            _source_key(), _sampling_hash(self.seed), struct("*").alias("row")
        )
        repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
        return self._with_copies(keyed_docs).select("row", repeats).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = coalesce(col("draw") <= col("cutoff"), lit(False)).cast("long")
        joined = LookupTable(self.sources, "source_key").join(df, "inner")
        return joined.withColumn("copies", col("epochs") + extra_copy)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, ``text``) by ``weights`` (``source``, ``weight``).

    A budget of ``volume`` times the total word count is split across sources in proportion to their weights. Each
    target is capped at ``max_epochs`` times the source's word count, and the excess is redistributed until no target
    exceeds its cap. If every source is capped, the mix is smaller than requested. Each document is included once per
    full epoch of its source. The remaining fractional epoch is filled in seeded hash order, so the sampled word count
    is within half a document of the target.

    Null is treated as a separate source, and a null text has zero words. Sources with no words or no positive weight
    are excluded, and multiple weights for the same source are summed. Duplicate rows all count; rows with the same
    id and text are sampled together as a single document.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError("volume may not be negative, and max_epochs must be positive.")
    input_docs = repartition_if_small(docs.select("doc_id", "source", "text"))
    size = word_count(col("text")).alias("size")
    doc_sizes, metrics = stage_with_metrics(
        input_docs.select("doc_id", _source_key(), _sampling_hash(seed), size),
        words=F.sum("size"),
    )
    sources = stage(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight")),
            "source_key",
            "left",
        )
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        .withColumn("capacity", col("source_size") * float(max_epochs))
    )
    target = least(
        col("weight")
        * _solve_words_per_weight(sources, volume * (metrics["words"] or 0)),
        "capacity",
    )
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    targets = sources.select(
        "source_key", "source_size", target.alias("target"), epochs.alias("epochs")
    )
    return MixPlan(
        stage(targets.join(_compute_cutoffs(doc_sizes, targets), "source_key", "left")),
        doc_sizes,
        seed,
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights by repeating ``cycle`` over the sources of ``docs`` in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit of weight by repeatedly capping sources and redistributing the remaining budget."""
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= col("capacity")
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("capacity"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0.0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return, per source, the largest sampling hash whose document's midpoint falls within the fractional epoch."""
    sizes_by_hash = doc_sizes.groupBy("source_key", "draw").agg(
        F.sum("size").alias("size")
    )
    block = shiftright("draw", 64 - DRAW_BLOCK_BITS)
    running_totals = with_running_total(
        sizes_by_hash, ["source_key"], block, ["draw"], col("size")
    )
    remaining_words = col("target") - col("epochs") * col("source_size")
    midpoint = col("so_far") - col("size") / 2
    sampled = (
        LookupTable(targets, "source_key")
        .join(running_totals, "inner")
        .filter(midpoint < remaining_words)
    )
    return sampled.groupBy("source_key").agg(F.max("draw").alias("cutoff"))


def _source_key() -> Column:
    """Return the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")

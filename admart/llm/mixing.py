"""Mix sources to target weights within a word budget, using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit into its target. To fill the remainder,
each document gets an exponential random key divided by its quality weight, and documents are
selected in key order while their cumulative size fits. This is weighted sampling without
replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006).

All running totals are computed over range partitions, so neither a very large source nor a very
large number of sources is processed by a single task.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from admart.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    as_string,
    select_keyed_texts,
    join_document_results,
)
from admart.llm.steps import checkpoint_and_cleanup
from admart.llm.words import Words, split_batches
from admart.operators.joins import lookup_join
from admart.operators.ordering import with_running_totals

MIN_QUALITY = 0.01
FULL_LENGTH_WORDS = 50
# Heaps' law exponent: typical prose of n words has at least n to this power distinct words.
VOCABULARY_GROWTH = 0.8


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    `weights` is either a mapping from source to weight (missing sources get 0) or a sequence that
    is cycled over the sources in code-point order, nulls last. The word budget is `share` times
    the corpus word count. Each source is capped at `max_epochs` epochs, and any shortfall is
    redistributed to the other sources by weight. `quality` names a column of sampling weights; if
    it is unset, short and repetitive texts are down-weighted.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    quality: str | None = None
    seed: int = 0

    def weight(self, source: Column, rank: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = [
                when(source.eqNullSafe(name), w) for name, w in self.weights.items()
            ]
            return coalesce(*cases, lit(0.0))
        weight_cycle = array(*[lit(float(weight)) for weight in self.weights])
        return weight_cycle[(rank % len(self.weights)).cast("int")]


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many times each row of `doc_id`, `text` and `source` appears in the mix.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken`,
    `source`, `quality` and `copies`. Documents are never split, so a source deviates from its
    target by at most half a document. Null is treated as a separate source. Null and empty texts
    have size 0 and are never sampled. Null, NaN and very low qualities are set to `MIN_QUALITY`.
    Sampling keys are derived from the seed, id and text, so results are deterministic; duplicate
    rows tie and are selected consecutively. Other columns are ignored. Empty input returns no rows.
    """
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _build_mix_plan(docs, config).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "quality",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Repeat each row, with all its columns, as many times as `plan_mix` specifies.

    Rows with the same id, text and source are treated as interchangeable.
    """
    copy_counts = (
        _build_mix_plan(docs, config)
        .filter(col("copies") > 0)
        .groupBy("document", "source")
        .agg(F.sum("copies").alias("copies"))
    )
    joined, result_col = join_document_results(
        docs, checkpoint_and_cleanup(copy_counts), ["source"], once=True
    )
    copy_index = explode(sequence(lit(1), col(result_col)["copies"]))
    return joined.withColumn(result_col, copy_index).drop(result_col)


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_stats = checkpoint_and_cleanup(
        _measure_documents(docs, config).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    source_order = col("source").asc_nulls_last()
    source_targets = _compute_source_targets(doc_stats, source_order, config)

    hash_bits = shiftrightunsigned(xxhash64(lit(config.seed), "document"), 12)
    keyed = doc_stats.withColumn(
        "key", -log((hash_bits + 0.5) / 2**52) / col("quality")
    )
    ordered = with_running_totals(
        keyed, [source_order, "key", "document", "row"], {"size": "size"}
    )

    size = col("size")
    source_size = col("source_size")
    epochs = floor(col("target") / source_size)
    midpoint = col("running_size") - col("source_start") - size / 2
    in_partial_epoch = midpoint <= col("target") - epochs * source_size
    copies = when(size > 0, epochs + in_partial_epoch.cast("int")).otherwise(0)
    return lookup_join(ordered, source_targets, ["source"]).withColumn(
        "copies", copies.cast("int")
    )


def _measure_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = Words(batch["text"])
            sorted_hashes = [
                np.sort(hashes) for hashes in words.by_text(words.hashes())
            ]
            sizes = np.array([len(h) for h in sorted_hashes])
            duplicate_counts = np.array(
                [np.count_nonzero(h[1:] == h[:-1]) for h in sorted_hashes]
            )
            with_sizes = batch.drop_columns("text").append_column(
                "size", pa.array(sizes)
            )
            yield with_sizes.append_column(
                "vocabulary", pa.array(sizes - duplicate_counts)
            )

    input_quality = (col(config.quality) if config.quality else lit(None)).cast(
        "double"
    )
    word_counts = select_keyed_texts(
        docs, as_string("source"), input_quality.alias("given")
    ).mapInArrow(
        count_words,
        f"{DOCUMENT_KEY_SCHEMA}, source string, given double, size bigint, vocabulary bigint",
    )
    diversity = try_divide("vocabulary", F.pow("size", VOCABULARY_GROWTH))
    heuristic_quality = least(diversity, lit(1)) * least(
        col("size") / FULL_LENGTH_WORDS, lit(1)
    )
    quality = nanvl("given", lit(0.0)) if config.quality else heuristic_quality
    clamped_quality = greatest(quality, lit(MIN_QUALITY)).alias("quality")
    return word_counts.select("document", "source", "size", clamped_quality)


def _compute_source_targets(
    doc_stats: DataFrame, source_order: Column, config: MixConfig
) -> DataFrame:
    """Return each source's size, start offset and target, all in words.

    Uses water-filling: each target is min(ceiling, level * weight), with the level chosen so that
    the targets sum to the budget. Sources are sorted by the level at which they hit their ceilings.
    Assuming that only a given prefix is capped yields a lower bound on the level, and the bound is
    exact for the correct prefix, so the level is the maximum over all prefixes.
    """
    source_sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_running_totals(
        source_sizes, [source_order], {"rank": lit(1), "words": "source_size"}
    )
    sources = checkpoint_and_cleanup(
        ranked.select(
            "source",
            "source_size",
            (col("running_words") - col("source_size")).alias("source_start"),
            (col("total_words") * float(config.share)).alias("budget"),
            (col("source_size") * config.max_epochs).alias("ceiling"),
            config.weight(col("source"), col("running_rank") - 1).alias("weight"),
        )
    )
    weight = col("weight")
    ceiling = col("ceiling")
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        [ceiling / weight, source_order],
        {"ceiling": ceiling, "weight": weight},
    )
    remaining_budget = col("budget") - (col("running_ceiling") - ceiling)
    remaining_weight = col("total_weight") - col("running_weight") + weight
    level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = least(ceiling, greatest(weight * level, lit(0.0))).alias("target")
    return sources.select("source", "source_size", "source_start", target)

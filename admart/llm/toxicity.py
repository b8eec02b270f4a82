"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

The model is trained on a bounded sample of labelled documents, using only their text. It then
scores each full text on the executors. Thresholds are calibrated in Spark on all labelled
documents that were not used for training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from admart.llm.convnet import ConvNet
from admart.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    as_string,
    select_keyed_texts,
    text_or_empty,
    join_document_results,
)
from admart.llm.steps import checkpoint_and_cleanup
from admart.llm.words import split_batches
from admart.operators.joins import lookup_join
from admart.runtime import create_local_dataframe

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Penalty, in errors, for moving a threshold to 0 or 1. With few labels it stays near the default.
THRESHOLD_REGULARISATION = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and threshold calibration settings.

    One in `reserve_one_in` labelled documents is held out for calibration. The model is trained on
    a random sample of the rest, limited to `max_rows` full texts and `max_bytes` in total; unsampled
    documents are also used for calibration. A false negative costs `miss_cost` false positives.
    """

    max_rows: int = 12_000
    max_bytes: int = 40_000_000
    reserve_one_in: int = 8
    miss_cost: float = 1.0
    seed: int = 0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return `doc_id`, `lang`, `score`, the language's `threshold` and `rejected` for every row.

    `labels` has `doc_id` and `toxic` (0 or 1) and may cover any subset of the documents. Labels with
    a null id or value are ignored, and conflicting labels resolve to 1. Without a toxic example,
    nothing is rejected. Null text is scored as an empty string; identical texts get the same score
    at any length. A null language forms its own group, and languages without labels use a threshold
    of 0.5. A score equal to its threshold is rejected. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    classified_df = _classify_documents(docs, labels, config)
    return classified_df.select(
        "document.doc_id", "lang", "score", "threshold", "rejected"
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Filter out the rows that `score_toxicity` rejects, preserving all columns."""
    rejected_df = _classify_documents(docs, labels, config).filter("rejected")
    joined_df, result_col = join_document_results(
        docs, rejected_df.select("document", "lang").distinct(), ["lang"]
    )
    return joined_df.filter(isnull(result_col)).drop(result_col)


def score_texts(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Score texts with a trained, fixed-size model; return `document`, `lang` and `score`."""
    weights = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            scores = ConvNet(**weights.value).scores(batch["text"])
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    texts = select_keyed_texts(docs, as_string("lang"))
    return texts.mapInArrow(
        score_batches, f"{DOCUMENT_KEY_SCHEMA}, lang string, score double"
    )


def calibrate_thresholds(examples: DataFrame, miss_cost: float = 1.0) -> DataFrame:
    """Return the `threshold` with the lowest error cost per `lang`, given `score` and `toxic`."""
    histograms = (
        examples.groupBy("lang", floor(col("score") * THRESHOLD_STEPS).alias("step"))
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
        .groupBy("lang")
        .agg(collect_list(struct("step", "toxic", "clean")).alias("bins"))
    )

    def evaluate_threshold(step: Column) -> Column:
        def add_bin_cost(acc: Column, score_bin: Column) -> Column:
            is_rejected = score_bin["step"] >= step
            return acc + when(is_rejected, score_bin["clean"]).otherwise(
                score_bin["toxic"] * miss_cost
            )

        threshold = step / THRESHOLD_STEPS
        penalty = THRESHOLD_REGULARISATION * F.abs(threshold / DEFAULT_THRESHOLD - 1)
        return struct(
            aggregate("bins", penalty, add_bin_cost), threshold.alias("threshold")
        )

    best = array_min(
        transform(sequence(lit(1), lit(THRESHOLD_STEPS - 1)), evaluate_threshold)
    )
    return histograms.select("lang", best["threshold"].alias("threshold"))


def _classify_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    deduped_labels = (
        labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("toxic"))
    )
    model, train_ids = _fit(docs, deduped_labels, config)
    scores = checkpoint_and_cleanup(score_texts(docs, model))
    calibration_labels = deduped_labels.join(
        broadcast(train_ids), "doc_id", "left_anti"
    )
    examples = scores.select("document.doc_id", "lang", "score").join(
        calibration_labels, "doc_id"
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return lookup_join(
        scores, calibrate_thresholds(examples, config.miss_cost), ["lang"]
    ).withColumns({"threshold": threshold, "rejected": col("score") >= threshold})


def _fit(
    docs: DataFrame, deduped_labels: DataFrame, config: TrainingConfig
) -> tuple[ConvNet, DataFrame]:
    """Train the model and return it with the training document ids (at most `max_rows`)."""
    sample_hash = xxhash64(lit(config.seed), "doc_id")
    sampled_labels = (
        deduped_labels.filter(sample_hash % config.reserve_one_in != 0)
        .orderBy(sample_hash)
        .limit(config.max_rows)
    )
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sample = checkpoint_and_cleanup(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    remaining_bytes = config.max_bytes
    selected_ids = []
    for _, doc_id, size in sorted(
        sample.select(sample_hash, "doc_id", octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected_ids.append((doc_id,))
    train_ids = create_local_dataframe(docs.sparkSession, selected_ids, "doc_id bigint")
    examples = sample.join(broadcast(train_ids), "doc_id").toArrow().sort_by("doc_id")
    labels = np.array(examples["toxic"].to_pylist(), np.int64)
    return (
        ConvNet.fit(examples["text"].combine_chunks(), labels, seed=config.seed),
        train_ids,
    )

"""Test the toxicity classifier on held-out labels. The insults in these texts are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from admart.llm import convnet
from admart.llm.convnet import ConvNet
from admart.llm.jobs import toxicity_scores
from admart.llm.tables import held_out, read_table
from admart.llm.toxicity import (
    TrainingConfig,
    calibrate_thresholds,
    drop_toxic,
    score_toxicity,
)
from admart.runtime import create_local_dataframe
from tests.data import values
from tests.llm.corpus import (
    conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_accuracy_is_high_in_every_language(spark, large_dir):
    scores_df = toxicity_scores(spark, large_dir).where("held_out")
    eval_pdf = scores_df.join(
        read_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    assert eval_pdf.score.between(0, 1).all()
    assert (eval_pdf.predicted == eval_pdf.toxic).groupby(
        eval_pdf.lang
    ).mean().min() > 0.96
    assert eval_pdf.rejected[eval_pdf.toxic == 1].mean() > 0.93
    assert eval_pdf.rejected[eval_pdf.toxic == 0].mean() < 0.01


def test_held_out_labels_languages_and_sources_do_not_leak_into_scores(
    spark, small_dir, warehouse
):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    masked_df = docs_df.withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    ).repartition(5)
    warehouse.write("input", "documents", masked_df)
    warehouse.write("input", "labels", labels_df.withColumn("toxic", flipped_label))
    score_dfs = [
        toxicity_scores(spark, folder)
        for folder in (small_dir, warehouse.folder("input"))
    ]
    assert values(score_dfs[0], "doc_id", "score") == values(
        score_dfs[1], "doc_id", "score"
    )


def test_wider_filters_learn_toxic_phrase_of_benign_words(monkeypatch):
    rng = random.Random(1)
    filler_words = generate_text(1, 40).split()

    def make_text(toxic: int) -> str:
        words = rng.choices(filler_words, k=8)
        words.insert(rng.randrange(9), "get lost" if toxic else "lost get")
        return " ".join(words)

    labels = np.arange(1200) % 2
    texts = pa.array(map(make_text, labels))
    model = ConvNet.fit(texts[:1000], labels[:1000])
    scores = model.scores(texts[1000:])
    assert np.mean((scores >= 0.5) == labels[1000:]) > 0.95
    monkeypatch.setattr(convnet, "WORDS_AT_ONCE", 3)
    assert model.scores(texts[1000:]) == pytest.approx(scores, abs=1e-4)


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("shy", 0.305, 1),
        ("shy", 0.1, 0),
        ("loud", 0.9, 1),
        ("loud", 0.705, 0),
    ] * 20
    rows += [(None, 0.9, 1), (None, 0.1, 0), ("rare", 0.02, 1)]
    examples_df = create_local_dataframe(
        spark, rows, "lang string, score double, toxic int"
    )
    assert values(calibrate_thresholds(examples_df)) == [
        (None, 0.5),
        ("loud", 0.71),
        ("rare", 0.5),
        ("shy", 0.3),
    ]


@pytest.fixture
def odd_corpus(spark):
    rows = [
        (n, f"{generate_text(n, 15)} {'nitwit' * (n % 4 == 0)} {generate_text(-n, 9)}")
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    rows += [
        (None, "You “NITWIT”!", None),
        (401, None, None),
        (402, "", "unlabelled"),
        *[(403, "such a nitwit")] * 2,
        (403, generate_text(403, 20)),
        (404, f"{generate_text(404, 100_000)} nitwit"),
        (405, generate_text(404, 100_000)),
    ]
    return with_conflicting_columns(
        make_documents_df(spark, rows)
    ), create_local_dataframe(spark, labels, LABELS_SCHEMA)


def test_scoring_handles_edge_case_rows(odd_corpus):
    scores_df = score_toxicity(*odd_corpus).where("doc_id IS NULL OR doc_id > 400")
    assert values(scores_df, "doc_id", "rejected") == [
        (None, True),
        (401, False),
        (402, False),
        (403, False),
        *[(403, True)] * 2,
        (404, True),
        (405, False),
    ]
    empty_text_row, null_text_row = values(
        scores_df.where("doc_id IN (401, 402)"), "score", "threshold"
    )
    assert empty_text_row == null_text_row and null_text_row[1] == 0.5


def test_drops_only_rejected_rows_and_respects_training_sample_limits(
    odd_corpus, monkeypatch
):
    original_fit, samples = ConvNet.fit, []
    monkeypatch.setattr(
        ConvNet,
        "fit",
        lambda *args, **kwargs: samples.append(args[0])
        or original_fit(*args, **kwargs),
    )
    filtered_df = drop_toxic(
        *odd_corpus, TrainingConfig(max_rows=200, max_bytes=20_000)
    )
    assert 19_000 < sum(len(text.encode()) for text in samples[0].to_pylist()) <= 20_000
    assert filtered_df.columns == odd_corpus[
        0
    ].columns and conflicting_columns_preserved(filtered_df.collect())
    assert values(filtered_df, "doc_id") == [n for n in range(400) if n % 4] + [
        401,
        402,
        403,
        405,
    ]


def test_empty_labels_reject_nothing_and_empty_input_returns_no_rows(spark):
    empty_labels_df = create_local_dataframe(spark, [], LABELS_SCHEMA)
    assert values(
        score_toxicity(make_documents_df(spark, [(1, "hm")]), empty_labels_df),
        "rejected",
    ) == [False]
    assert score_toxicity(
        make_documents_df(spark, []),
        create_local_dataframe(spark, [(1, 1)], LABELS_SCHEMA),
    ).isEmpty()

"""Tests for source mixing: word targets, epochs and weighted sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from admart.llm.mixing import MIN_QUALITY, MixConfig, mix_documents, plan_mix
from tests.data import values
from tests.llm.corpus import (
    conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def redistribute_word_targets(sizes: dict) -> dict:
    """Allocate words by weight, redistributing the excess until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    counts = {
        "B": 3,
        "a": 900,
        "b": 40,
        "z": 140,
        "é": 60,
        "～": 200,
        "🎉": 150,
        None: 100,
        "": 70,
    }
    sources = list(Counter(counts).elements())
    generated_rows = [
        (n, generate_text(n, rng.randint(1, 60)), "en", name)
        for n, name in enumerate(sources)
    ]
    edge_cases = [
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, generate_text(0, 5000)),
        *[(-4, "a\xa0b\x0bc")] * 9,
    ]
    return [
        *generated_rows,
        *[(*row, None, "a") for row in edge_cases],
        (-5, " ", None, "wordless"),
    ]


def test_each_source_meets_target_to_nearest_whole_document(spark, rows):
    plan = plan_mix(with_conflicting_columns(make_documents_df(spark, rows))).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, *_ in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    targets = redistribute_word_targets(sizes)
    assert sum(targets[name] == 3 * size for name, size in sizes.items()) >= 3

    for name, source_rows in by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[name]] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(r.size for r in source_rows) / 2
        )
        epochs = targets[name] // max(sizes[name], 1)
        assert {row.copies for row in source_rows if row.size} <= {
            epochs,
            min(epochs + 1, 3),
        }
        assert all(row.taken == row.copies * row.size for row in source_rows)


def test_mix_matches_plan_regardless_of_partitioning(spark, rows, configure):
    plan = plan_mix(make_documents_df(spark, rows)).collect()
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, reversed(rows)))
    mixed_df = mix_documents(docs_df)
    assert mixed_df.columns == docs_df.columns and conflicting_columns_preserved(
        mixed_df.collect()
    )
    planned_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(values(mixed_df, "doc_id")) == planned_copies


def test_sampling_probability_follows_quality_weights(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "'word' AS text",
        "if(id < 19990, 'web', 'unlisted') AS source",
        "array(1.0, 4.0, NULL, double('NaN'))[id % 4] AS grade",
    )
    plan_df = plan_mix(
        docs_df, MixConfig(weights={"web": 1}, share=0.05, quality="grade")
    )
    copies_by_quality = dict(plan_df.groupBy("quality").agg(F.sum("copies")).collect())
    assert (
        sum(copies_by_quality.values()) == 1000 and copies_by_quality[MIN_QUALITY] < 15
    )
    assert copies_by_quality[4.0] / copies_by_quality[1.0] == pytest.approx(
        3.75, rel=0.2
    )
    assert set(values(plan_df.filter("source = 'unlisted'"), "target", "taken")) == {
        (0, 0)
    }


def test_short_and_repetitive_texts_get_lower_quality_scores(spark):
    plan_df = plan_mix(
        make_documents_df(
            spark,
            enumerate([generate_text(1, 200), generate_text(1, 10), "buy " * 200]),
        )
    )
    baseline, short, repetitive = (
        quality for _, quality in values(plan_df, "doc_id", "quality")
    )
    assert (baseline, short) == (1.0, 0.2) and repetitive < 0.02


def test_empty_input(spark):
    assert mix_documents(make_documents_df(spark, [])).isEmpty()

"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, regexp_count

import corpus_pipeline
from admart.runtime import create_local_dataframe
from tests.data import values
from tests.llm.corpus import (
    conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def run(spark, warehouse):
    def run_pipeline(rows, labels):
        docs_df = make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        )
        warehouse.write("input", "documents", with_conflicting_columns(docs_df))
        warehouse.write(
            "input",
            "labels",
            create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
        )
        return corpus_pipeline.run(spark, warehouse.folder("input"), warehouse.root)

    return run_pipeline


def test_each_stage_removes_its_injected_defects(run, warehouse):
    # The insult is synthetic test data.
    toxic_ids = range(0, 200, 5)
    footer = "All rights reserved, here and everywhere else."
    rows = [
        (
            n,
            f"{generate_text(n, 80)} {'nitwit' * (n in toxic_ids)}\n{footer}",
            "en",
            "abc"[n % 3],
        )
        for n in range(200)
    ]
    rows += [
        (201, rows[1][1], None, None),
        (202, f"{generate_text(2, 80)} with a new ending", "en", "a"),
        (203, f"{generate_text(203, 50)}\n{footer.replace(',', ';')}", "en", "a"),
        *[(204, generate_text(204, 50), "en", "a")] * 2,
        (205, None, "en", "a"),
        (None, generate_text(206, 50), "en", "a"),
    ]
    chunks_df = run(rows, [(n, int(n in toxic_ids)) for n in range(150)])
    source_df = warehouse.read("input", "documents")
    stage_dfs = [
        warehouse.read("corpus", name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == source_df.dtypes for stage_df in stage_dfs)
    non_toxic_df, line_dedup_df, doc_dedup_df, mixed_df = stage_dfs

    non_toxic_ids = [n for n in range(200) if n not in toxic_ids]
    assert values(non_toxic_df, "doc_id") == [
        None,
        *non_toxic_ids,
        201,
        202,
        203,
        204,
        204,
        205,
    ]
    assert values(
        line_dedup_df.filter(col("text").contains("All rights")), "doc_id"
    ) == [1]
    assert line_dedup_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert values(doc_dedup_df, "doc_id") == [None, *non_toxic_ids, 201, 203, 204]

    word_count = regexp_count("text", lit(r"\S+"))
    words_by_source = dict(mixed_df.groupBy("source").agg(F.sum(word_count)).collect())
    assert [
        words_by_source[name] / words_by_source["c"] for name in "ab"
    ] == pytest.approx([5, 2], rel=0.05)
    assert conflicting_columns_preserved(mixed_df.collect())
    assert Counter(values(chunks_df.filter("start = 0"), "doc_id")) == Counter(
        values(mixed_df, "doc_id")
    )


def test_empty_input(run):
    assert run([], []).isEmpty()

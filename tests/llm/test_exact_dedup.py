"""Tests for the cuckoo filter and content index, with SQL as the deduplication reference."""

import hashlib

import duckdb
import pytest

from admart.crosscheck import build_job_sql
from admart.llm import exact_dedup, jobs
from admart.llm.cuckoo import CuckooFilter
from admart.llm.exact_dedup import ContentIndex, find_exact_duplicates
from tests.compare import assert_matches_sql, assert_same_table
from tests.data import values
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def digests(numbers: range) -> list[bytes]:
    return [hashlib.sha256(b"%d" % number).digest() for number in numbers]


def test_cuckoo_filter_handles_overflow_resize_and_delete():
    cuckoo = CuckooFilter()
    keys = digests(range(15_000))
    assert cuckoo.insert(keys[:40]) and cuckoo.contains(keys[:40]).all()
    assert not cuckoo.insert(keys[40:])
    cuckoo.grow(keys)
    assert cuckoo.slots.size <= 32_768

    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert cuckoo.contains(keys).all()
    assert cuckoo.contains(digests(range(20_000, 120_000))).sum() < 30
    cuckoo.delete(keys[::2])
    assert cuckoo.contains(keys[1::2]).all() and cuckoo.contains(keys[::2]).sum() < 5
    cuckoo.delete(keys[1::2])
    assert not cuckoo.slots.any()


def test_digests_with_same_fingerprint_are_deleted_independently():
    cuckoo = CuckooFilter()
    colliding_keys = [b"same head, one tail", b"same head, other tail"]
    cuckoo.insert(colliding_keys)
    cuckoo.delete(colliding_keys[:1])
    assert cuckoo.contains(colliding_keys[1:]).all()
    cuckoo.insert(colliding_keys[:1])
    cuckoo.delete(colliding_keys)
    assert not cuckoo.slots.any()


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, medium_dir), jobs.exact_duplicates, medium_dir
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    *[(4, "a b")] * 2,
    (None, "a\nb"),
    (5, "ab"),
    (6, "a\xa0b"),
    (None, "alone"),
    (7, generate_text(1, 200_000)),
    (8, generate_text(1, 200_000) + "!"),
    *[(number, "é " * (number % 2) + "hot") for number in range(100, 3000)],
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_edge_case_rows_match_reference_sql(spark, rows):
    docs_df = make_documents_df(spark, rows)
    connection = duckdb.connect()
    connection.register("documents", docs_df.toArrow())
    expected = connection.sql(build_job_sql(jobs.exact_duplicates)).to_arrow_table()
    assert_same_table(
        find_exact_duplicates(with_conflicting_columns(docs_df)).toArrow(), expected
    )


def test_false_positives_and_shard_overflow_do_not_merge_distinct_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "MIN_SHARDS", 1)
    docs_df = spark.range(120_000).selectExpr("id AS doc_id", "string(id) AS text")
    assert exact_dedup._probe_and_insert(CuckooFilter(), set(), digests(range(120_000)))
    assert (
        find_exact_duplicates(docs_df).filter("kept AND group_size = 1").count()
        == 120_000
    )


def test_index_persists_inserts_and_deletes(spark, tmp_path):
    initial_df = make_documents_df(
        spark, [(1, "red"), (2, "r e d"), (3, "green"), (4, "blue")]
    )
    ContentIndex.empty(spark).insert(initial_df)[0].save(str(tmp_path / "one"))
    index = ContentIndex.load(spark, str(tmp_path / "one"))
    incoming_df = make_documents_df(
        spark, [(11, "red"), (12, "green"), (13, "bl ue"), (14, "pink")]
    )
    assert values(index.find(incoming_df), "doc_id") == [11, 12, 13]

    index.delete(make_documents_df(spark, [(2, ""), (3, ""), (99, "")])).save(
        str(tmp_path / "two")
    )
    index = ContentIndex.load(spark, str(tmp_path / "two"))
    assert sum(len(shard["keys"]) for shard in index.shards.collect()) == 2
    assert values(index.insert(incoming_df)[1].drop("text_sha256")) == [
        (11, 1, 2, False),
        (12, 12, 1, True),
        (13, 13, 2, True),
        (14, 14, 1, True),
    ]
    with pytest.raises(FileNotFoundError):
        ContentIndex.load(spark, str(tmp_path / "three"))

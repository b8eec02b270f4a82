"""Tests for word hashing, batching, banded alignment, tiling and checkpointing."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from admart.llm import buckets
from admart.llm.alignment import bounded_edit_distance
from admart.llm.steps import SHUFFLE_CLEANUP, checkpoint_and_cleanup
from admart.llm.words import BATCH_BYTES, Words, split_batches
from tests.llm.corpus import edit_distance, apply_random_edits

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(st.lists(st.text("aAbé🎉\0 \n\x0b\xa0", max_size=40), max_size=6))
def test_words_split_on_ascii_whitespace_and_map_one_to_one_to_hashes(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [text.lower().encode().split() for text in texts]
    assert [len(hashes) for hashes in words.by_text(words.hashes())] == [
        len(tokens) for tokens in expected
    ]
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_split_batches_preserves_rows_and_limits_batch_size():
    texts = ["x" * 1000] * 3000 + ["y" * 3 * BATCH_BYTES] + [""] * 10_000
    batches = list(split_batches([pa.record_batch({"text": texts})], "text"))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 4096 and len(batches) > 5


@hypothesis_settings
@given(st.text("abc", max_size=14), st.text("abc", max_size=14), st.integers(0, 16))
def test_bounded_edit_distance_matches_reference(first, second, limit):
    distance = edit_distance(first, second)
    assert bounded_edit_distance(first, second, limit) == (
        distance if distance <= limit else None
    )


def test_bounded_edit_distance_is_exact_at_limit_for_long_sequences():
    rng = random.Random(1)
    for alphabet in (range(2), range(5), range(10_000)):
        for num_edits in (1, 20, 300):
            first = rng.choices(alphabet, k=900)
            second = apply_random_edits(rng, first, num_edits, alphabet)
            distance = edit_distance(first, second)
            assert bounded_edit_distance(first, second, distance) == distance
            assert bounded_edit_distance(second, first, distance + 7) == distance
            assert bounded_edit_distance(first, second, distance - 1) is None


def test_bounded_edit_distance_widens_band_when_too_narrow():
    first = list(range(30_000))
    for num_edits in (3, 600):
        second = [
            -1 if symbol % (30_000 // num_edits) == 0 else symbol for symbol in first
        ]
        assert bounded_edit_distance(first, second, 6000) == num_edits


def test_tiles_have_bounded_size_and_cover_each_candidate_pair_once(spark):
    members_df = spark.range(300).select(
        col("id").alias("node"),
        (col("id") >= 290).cast("bigint").alias("bucket"),
        lit(0).alias("bytes"),
        (col("id") % 2 == 0).alias("seeks"),
        (col("id") % 3 > 0).alias("offered"),
    )
    tiles_df = buckets.replicate_to_tiles(
        members_df, side_bytes=20 * buckets.MEMBER_BYTES
    )
    assert tiles_df.groupBy("tile").count().agg(F.max("count")).first()[0] < 70

    def generate_all_pairs(node, seeks, offered):
        sides = (
            [node_id for node_id, selected in zip(node, mask) if selected]
            for mask in (seeks, offered)
        )
        return product(*sides)

    pair_counts = Counter(
        map(tuple, buckets.links_in_tiles(tiles_df, generate_all_pairs).collect())
    )
    pairs = product(range(0, 300, 2), range(300))
    assert pair_counts == {
        (a, b): 1 for a, b in pairs if b % 3 and (a >= 290) == (b >= 290)
    }


def test_checkpoint_truncates_lineage_and_restores_config(spark, tmp_path):
    spark.range(50).write.parquet(str(tmp_path / "input"))
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    checkpointed_df = checkpoint_and_cleanup(
        spark.read.parquet(str(tmp_path / "input")).repartition(3)
    )
    for file in (tmp_path / "input").glob("*.parquet"):
        file.write_bytes(b"")
    assert checkpointed_df.agg(F.sum("id")).first()[0] == 1225
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_setting

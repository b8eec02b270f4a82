"""Tests for near-duplicate clustering against a brute-force all-pairs alignment."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from admart.llm.buckets import MEMBER_BYTES, TILE_SIDE_BYTES
from admart.llm.near_dedup import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
    prune_unmatchable_probes,
)
from admart.runtime import create_local_dataframe
from tests.data import values
from tests.llm.corpus import (
    conflicting_columns_preserved,
    make_documents_df,
    edit_distance,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str) -> list[tuple]:
    words = text.lower().split()
    return [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]


def brute_force(texts: list[str]) -> list[int]:
    cluster_ids = np.arange(len(texts))
    for (i, first), (j, second) in combinations(enumerate(map(shingles, texts)), 2):
        if cluster_ids[i] != cluster_ids[j] and not set(first).isdisjoint(second):
            if 5 * edit_distance(first, second) <= max(len(first), len(second)):
                min_id, max_id = sorted(cluster_ids[[i, j]])
                cluster_ids[cluster_ids == max_id] = min_id
    return cluster_ids.tolist()


@pytest.fixture(scope="module")
def family_texts():
    """Return test texts and their expected cluster IDs.

    Covers variants on both sides of the similarity threshold, a transitive chain of
    overlapping texts, and texts with a shared prefix.
    """
    rng = random.Random(5)
    vocabulary = generate_text(0, 500).split()
    texts = [generate_text(seed, 80) for seed in range(100, 130)]
    for seed, num_variants in ((1, 60), (2, 8), (3, 8), (4, 2)):
        words = generate_text(seed, 120).split()
        texts += [
            " ".join(apply_random_edits(rng, words, n % 9, vocabulary))
            for n in range(num_variants)
        ]
    chain_words = generate_text(6, 400).split()
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    texts += [
        f"{generate_text(7, 60)} {generate_text(seed, 50)}" for seed in range(200, 230)
    ]
    rng.shuffle(texts)
    return texts, brute_force(texts)


@pytest.mark.parametrize("tile_bytes", [TILE_SIDE_BYTES, 12 * MEMBER_BYTES])
def test_clusters_match_brute_force(spark, family_texts, tile_bytes):
    texts, expected = family_texts
    result_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), tile_bytes=tile_bytes
    )
    assert values(result_df) == [
        (doc_id, cluster_id, expected.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_prunes_unmatchable_probes_from_skewed_bucket(spark):
    # The shared prefix has 80 shingles, so a 20-word suffix is the longest that can still match.
    suffix_lengths = {0: 50, 1: 20, 2: 20, 3: 21, **dict.fromkeys(range(4, 60), 40)}
    texts = {
        node: " ".join(
            [generate_text(0, 84), *(f"w{node}.{i}" for i in range(num_words))]
        )
        for node, num_words in suffix_lengths.items()
    }
    texts[60] = f"{texts[59]} again"
    skewed_bucket = [(0, node, min(node, 59), node != 0, True, 0) for node in texts]
    small_bucket = [(1, node, node, node != 10, True, 0) for node in (10, 11, 12)]
    schema = (
        "bucket long, node long, label long, seeks boolean, offered boolean, bytes int"
    )
    remaining_df = prune_unmatchable_probes(
        create_local_dataframe(spark, skewed_bucket + small_bucket, schema),
        create_local_dataframe(spark, texts.items(), "node long, text string"),
        OrderMinHash(),
        4 * MEMBER_BYTES,
    )
    assert brute_force([texts[1], texts[2], texts[3]]) == [0, 0, 2]
    assert values(remaining_df, "bucket", "node") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 10),
        (1, 11),
        (1, 12),
    ]


def signature_similarity(first: str, second: str) -> float:
    minhash = OrderMinHash(miss_rate=1e-100)
    first_signature, second_signature = minhash.sketches(
        list(minhash.shingles(pa.array([first, second])))
    )
    return (first_signature == second_signature).mean()


def test_signatures_are_sensitive_to_order_and_repetition():
    parts = [generate_text(seed, 200) for seed in range(8)]
    assert signature_similarity(" ".join(parts), " ".join(parts[:-1])) == pytest.approx(
        0.875**4, abs=0.05
    )
    assert signature_similarity(" ".join(parts), " ".join(reversed(parts))) < 0.02
    assert signature_similarity(" ".join(parts[:1] * 2), " ".join(parts[:1] * 8)) < 0.02


@pytest.fixture
def odd_docs(spark):
    long_text = generate_text(1, 60_000)
    halves = [generate_text(2, 100), generate_text(3, 100)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "two words")] * 3,
        (None, "TWO\nwords"),
        (None, "no id at all"),
        (5, long_text),
        (6, f"new start {long_text} new end"),
        (7, f"{long_text[:200_000]} {generate_text(4, 30_000)}"),
        (8, " ".join(halves)),
        (9, " ".join(reversed(halves))),
        (9, "another text with that id"),
    ]
    return with_conflicting_columns(make_documents_df(spark, rows))


def test_edge_case_rows(odd_docs):
    assert values(cluster_near_duplicates(odd_docs)) == [
        (None, None, 1, True),
        (None, 4, 4, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 1, 3, False),
        *[(4, 4, 4, False)] * 2,
        (4, 4, 4, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
        (8, 8, 1, True),
        *[(9, 9, 1, True)] * 2,
    ]


def test_keeps_one_row_per_cluster_with_all_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert (
        deduplicated_df.columns == odd_docs.columns
        and conflicting_columns_preserved(deduplicated_df.collect())
    )
    assert values(deduplicated_df, "doc_id") == [None, 1, 4, 5, 7, 8, 9, 9]


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()

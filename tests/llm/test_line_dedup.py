"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random
from string import ascii_letters

import pytest

from admart.llm import buckets
from admart.llm.line_dedup import COUNT_COLUMNS, EditTolerance, dedup_lines
from tests.data import values
from tests.llm.corpus import (
    conflicting_columns_preserved,
    make_documents_df,
    edit_distance,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def brute_force(texts: list[str], tolerance: EditTolerance) -> list[tuple]:
    def is_near_duplicate(line: str, other: str) -> bool:
        limit = min(
            tolerance.max_edits, min(len(line), len(other)) // tolerance.chars_per_edit
        )
        return (
            abs(len(line) - len(other)) <= limit and edit_distance(line, other) <= limit
        )

    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        kept_lines, counts = [], [0, 0, 0]
        for line in text.split("\n"):
            if line.strip():
                match_type = (
                    1
                    if line in seen
                    else 2 * any(is_near_duplicate(line, other) for other in seen)
                )
                counts[match_type] += 1
                seen.add(line)
            if not line.strip() or match_type == 0:
                kept_lines.append(line)
        results.append((doc_id, "\n".join(kept_lines), *counts))
    return results


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(4, 6), EditTolerance(0)], ids=str
)
def test_random_variants_of_varying_length_match_brute_force(spark, tolerance):
    rng, alphabet = random.Random(3), "abcde é🎉"
    originals = [
        rng.choices(alphabet, k=length) for length in [*range(1, 70), 95, 96, 97, 300]
    ]
    lines = [
        "".join(apply_random_edits(rng, line, rng.randint(0, 4), alphabet))
        for line in originals
        for _ in range(5)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start::40]) for start in range(40)]
    result_df = dedup_lines(make_documents_df(spark, enumerate(texts)), tolerance)
    assert values(result_df, "doc_id", "text", *COUNT_COLUMNS) == brute_force(
        texts, tolerance
    )


@pytest.mark.parametrize(
    "alphabet, length, edits", [("abcd", 9, 9), (ascii_letters + "é🎉", 30, 3)]
)
def test_skewed_bucket_split_into_tiles_finds_all_matches(
    spark, alphabet, length, edits
):
    rng = random.Random(4)
    prefix = "every one of these lines begins alike: "
    suffixes = [rng.choices(alphabet, k=length) for _ in range(100)]
    suffixes += [
        apply_random_edits(rng, suffix, edits, alphabet) for suffix in suffixes
    ]
    texts = [prefix + "".join(suffix) for suffix in suffixes]
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(texts)), tile_bytes=25 * buckets.MEMBER_BYTES
    )
    expected = brute_force(texts, EditTolerance())
    assert 30 < sum(row[-1] for row in expected) < 170
    assert values(result_df, "doc_id", "text", *COUNT_COLUMNS) == expected


def test_dissimilar_lines_with_shared_prefix_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    original_fn, tile_dfs = buckets.links_in_tiles, []
    monkeypatch.setattr(
        buckets,
        "links_in_tiles",
        lambda *args: tile_dfs.append(args[0]) or original_fn(*args),
    )
    texts = [
        f"the one opening of them all, and {generate_text(seed, 20)[:90]}"
        for seed in range(5000)
    ]
    assert (
        dedup_lines(make_documents_df(spark, enumerate(texts)))
        .filter("lines_kept = 1")
        .count()
        == 5000
    )
    num_pairs = sum(
        size**2 for _, size in tile_dfs[0].groupBy("tile").count().collect()
    )
    assert num_pairs < 100 * len(texts)


def test_edge_case_rows(spark):
    long_line = generate_text(1, 200_000)
    rows = [
        (None, "only here\nshared"),
        (1, None),
        (2, ""),
        *[(3, "shared\n\n \t\nshared\nend\n")] * 2,
        (4, long_line),
        (5, f"x{long_line[:600_000]}y{long_line[600_000:-1]}"),
        (6, long_line + "four"),
        (7, "\n".join(["again"] * 50_000)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, *COUNT_COLUMNS]
    assert conflicting_columns_preserved(result_df.collect())
    assert values(result_df, "doc_id", "text", *COUNT_COLUMNS) == [
        (None, "only here", 1, 1, 0),
        (1, None, 0, 0, 0),
        (2, "", 0, 0, 0),
        *[(3, "shared\n\n \t\nend\n", 2, 1, 0)] * 2,
        (4, long_line, 1, 0, 0),
        (5, "", 0, 0, 1),
        (6, long_line + "four", 1, 0, 0),
        (7, "again", 1, 49_999, 0),
    ]


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_rejects_overly_permissive_edit_tolerance():
    with pytest.raises(ValueError, match="max_edits"):
        EditTolerance(max_edits=4, chars_per_edit=4)

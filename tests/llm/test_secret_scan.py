"""Test the secret scan against a Python regex reference. All keys and passwords here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from admart.llm.jobs import secret_report
from admart.llm.secret_scan import CHARACTER_CLASSES, max_window_entropy, scan_secrets
from tests.compare import get_physical_plan
from tests.data import values
from tests.llm.corpus import (
    conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [(ASSIGNMENT_PATTERN, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
KINDS = ["assign", "access", "hex", "entropy"]


def brute_force_max_entropy(text: str, window: int) -> float:
    window_counts = (
        Counter(text[start : start + window]) for start in range(len(text) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in window_counts
    )


def brute_force(text: str) -> list[tuple]:
    spans = {
        (match.start(), rank, match.end())
        for rank, (regex, group, min_length) in enumerate(RULES)
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    } | {
        (match.start(), 3, match.end())
        for char_class in CHARACTER_CLASSES
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
        )
        if round(brute_force_max_entropy(match[0], char_class.window), 9)
        >= char_class.min_bits
    }
    return [(start, end, KINDS[rank]) for start, rank, end in sorted(spans)]


def run_secret_scan(spark, texts, **options) -> list[list[tuple]]:
    rows = (
        scan_secrets(make_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in rows]


def test_spans_match_brute_force_on_random_texts(spark):
    rng = random.Random(7)
    literals = [
        "token=",
        "PassWord' : '",
        "apikey:",
        "api_key",
        "ſecret=",
        "AKIA",
        "é🎉",
        *' \n"',
    ]
    alphabets = [
        "ab",
        "0123456789abcdef",
        *(char_class.alphabet for char_class in CHARACTER_CLASSES),
    ]

    def generate_fragment() -> str:
        chars = rng.choices(
            rng.choice(alphabets), k=rng.choice([3, 5, 6, 16, 23, 24, 45])
        )
        return rng.choice(literals) if rng.random() < 0.6 else "".join(chars)

    texts = [
        "".join(generate_fragment() for _ in range(length % 60))
        for length in range(480)
    ]
    expected = [brute_force(text) for text in texts]
    assert (
        min(Counter(span[2] for spans in expected for span in spans)[k] for k in KINDS)
        > 20
    )
    assert run_secret_scan(spark, texts, allow_list=()) == expected


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(8)
    char_class = CHARACTER_CLASSES[-1]
    texts = [
        "".join(rng.choices(char_class.alphabet[:n], k=23 + n)) for n in range(1, 66)
    ]
    entropy_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "bits", max_window_entropy(col("text"), char_class)
    )
    expected = [brute_force_max_entropy(text, char_class.window) for text in texts]
    actual = [bits for _, bits in values(entropy_df, "doc_id", "bits")]
    assert actual == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_window_in_low_entropy_string(spark):
    text = "A" * 300 + "q7Zp2LmX9vRt4KwB8nYc3HdF" + "A" * 300
    assert run_secret_scan(spark, [text, "A" * 700]) == [
        [(0, len(text), "entropy")],
        [],
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "sha256-q7Zp2LmX9vRt4KwB8nYc3HdF",
        "q7Zp2LmX9vRt4KwB8nYcEXAMPLE",
        string.ascii_letters,
        "src/main/QuickBrownFoxJumpsOverLazyDog",
    ]
    assert all(run_secret_scan(spark, false_positives, allow_list=()))
    assert run_secret_scan(spark, [*false_positives, "token=example"]) == [
        [],
        [],
        [],
        [],
        [(0, 13, "assign")],
    ]


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(spark):
    texts = ['🎉 Token = "' + "a" * 24, "password = short"]
    assert run_secret_scan(spark, texts) == [[(2, 35, "assign"), (11, 35, "hex")], []]


def test_report_handles_edge_case_rows(spark, warehouse):
    many_secrets = "passwd=hunter22 " * 20_000
    trailing_secret = generate_text(1, 200_000) + " 🎉 AKIA" + "Q" * 16
    rows = [
        (None, "token=" + "a" * 24),
        (1, None),
        *[(2, "")] * 2,
        (3, many_secrets),
        (4, trailing_secret),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    warehouse.write("input", "documents", docs_df)
    report_df = secret_report(spark, warehouse.folder("input"))

    def build_expected_row(text: str) -> tuple:
        spans = brute_force(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [sum(span[2] == kind for span in spans) for kind in KINDS[:3]]
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert values(report_df) == [
        (doc_id, *build_expected_row(text or "")) for doc_id, text in rows
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
    assert conflicting_columns_preserved(
        scan_secrets(docs_df.filter("doc_id < 3")).collect()
    )


def test_empty_input(spark):
    assert run_secret_scan(spark, []) == []

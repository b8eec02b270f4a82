"""Secret detection in text, using known patterns and high-entropy strings.

Every run of a character class is a candidate. A sliding window tracks per-symbol counts, and the
candidate is reported if the Shannon entropy of any window reaches the class's threshold, unless it
matches the allow-list. The scan is a single projection of built-in functions, so it needs no
shuffle and no Python UDFs.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    concat,
    floor,
    get,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from admart.functions.arithmetic import coalesce_zero
from admart.functions.columns import any_of
from admart.llm.documents import text_or_empty
from admart.llm.steps import let

ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class KnownPattern:
    """A secret pattern. The full match is reported if `group` is at least `min_length` long."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its window size and entropy threshold in bits per character."""

    alphabet: str
    window: int
    min_bits: float

    @property
    def regex(self) -> str:
        char_pattern = f"[{_to_regex_ranges(self.alphabet)}]"
        return f"(?<!{char_pattern}){char_pattern}{{{self.window},}}"


KNOWN_PATTERNS = (
    KnownPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    KnownPattern("access", r"AKIA[A-Z0-9]{16,}"),
    KnownPattern("hex", r"[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
    ),
)

# High-entropy false positives: UUIDs, integrity hashes, placeholders, sequential characters,
# plain numbers, and identifiers or paths made of words.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefgh|01234567|12345678",
    r"^[0-9]+$",
    r"^(?=.{0,200}$)(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[/_-])++$",
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[KnownPattern] = KNOWN_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace `secrets`, an array of (`start`, `end`, `kind`) spans found in `text`.

    Offsets are zero-based code points, and ends are exclusive. Spans are sorted by start, then by
    the order of `patterns`, with the kind "entropy" last. The allow-list holds regular expressions
    and suppresses only that kind. Each row is scanned in full and independently, so ids, duplicates
    and other columns have no effect. Null and empty texts have no spans. Empty input returns an
    empty DataFrame.
    """
    text = text_or_empty()
    kinds = array(
        *[lit(kind) for kind in (*(pattern.kind for pattern in patterns), ENTROPY_KIND)]
    )

    def find_pattern_spans(rank: int, pattern: KnownPattern) -> Column:
        def meets_min_length(secret: Column) -> Column:
            return length(secret) >= pattern.min_length

        return _find_spans(text, pattern.regex, pattern.group, rank, meets_min_length)

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        def is_likely_secret(candidate: Column) -> Column:
            is_allowed = any_of(candidate.rlike(regex) for regex in allow_list)
            return ~is_allowed & (
                max_window_entropy(candidate, char_class) >= char_class.min_bits
            )

        return _find_spans(text, char_class.regex, 0, len(patterns), is_likely_secret)

    def label_span(span: Column) -> Column:
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return struct(start, end, kinds[span["rank"]].alias("kind"))

    all_spans = concat(
        *[find_pattern_spans(*pair) for pair in enumerate(patterns)],
        *map(find_entropy_spans, char_classes),
    )
    # Several character classes can report the same span; sorting makes the duplicates adjacent.
    spans = let(sort_array(all_spans), _drop_adjacent_duplicates)
    return docs.withColumn("secrets", transform(spans, label_span))


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a string, in bits per character.

    The string must be at least one window long. With counts c in a window of w symbols, the entropy
    is log2(w) - sum(c * log2(c)) / w. Each step updates two counts and their two terms in the sum.
    The terms are fixed-point multiples of 2^-40, so rounding error does not accumulate.
    """
    window, scale = char_class.window, 2**40
    terms = [
        round(count * math.log2(count or 1) * scale) for count in range(window + 1)
    ]
    term_deltas = array(*[lit(b - a).cast("bigint") for a, b in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = state["counts"][symbol]
        total = state["total"] + (
            term_deltas[count] if delta > 0 else -term_deltas[count - 1]
        )
        counts = transform(
            state["counts"], lambda n, i: when(i == symbol, n + delta).otherwise(n)
        )
        return make_state(counts, total, state["lowest"])

    def get_running_min(state: Column) -> Column:
        return least(state["lowest"], state["total"])

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            # The window is full before an eviction, so its total counts toward the minimum.
            full_state = acc.withField("lowest", get_running_min(acc))
            after_eviction = let(
                full_state, lambda state: update_count(state, symbols[i - window], -1)
            )
            before_insert = when(i >= window, after_eviction).otherwise(acc)
            return let(before_insert, lambda state: update_count(state, symbols[i], 1))

        zero_counts = array_repeat(lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, lit(0).cast("bigint"), lit(terms[window]).cast("bigint")
        )
        positions = sequence(lit(0), size(symbols) - 1)
        return aggregate(positions, initial_state, slide_window, get_running_min)

    alphabet = lit(char_class.alphabet)
    symbols = transform(split(candidate, ""), lambda char: position(char, alphabet) - 1)
    return F.round(
        math.log2(window) - let(symbols, compute_min_total) / (window * scale), 9
    )


def _find_spans(
    text: Column,
    regex: str,
    group: int,
    rank: int,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of leftmost non-overlapping matches whose `group` satisfies `predicate`.

    Spark does not return match offsets. Since gaps and matches alternate, each end offset is the
    cumulative sum of their lengths.
    """

    def build_spans(matches: Column) -> Column:
        secrets = regexp_extract_all(text, lit(regex), group) if group else matches
        gaps = F.slice(split(text, regex), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )

        def make_span(match: Column, end: Column) -> Column:
            start = (end - length(match)).alias("start")
            return struct(start, lit(rank).alias("rank"), end.alias("end"))

        spans = zip_with(matches, let(offset_deltas, _prefix_sums), make_span)
        accepted = zip_with(
            secrets, spans, lambda secret, span: when(predicate(secret), span)
        )
        return when(size(matches) > 0, array_compact(accepted)).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), build_spans)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in log n passes with doubling offsets. Appending would be O(n^2)."""

    def add_shifted(acc: Column, offset: Column) -> Column:
        return transform(acc, lambda x, i: x + coalesce_zero(get(acc, i - offset)))

    passes = sequence(lit(0), floor(log2(size(values) + 1)))
    offsets = transform(passes, lambda exponent: F.pow(2, exponent).cast("int"))
    return aggregate(offsets, values, add_shifted)


def _drop_adjacent_duplicates(items: Column) -> Column:
    return F.filter(items, lambda item, i: ~item.eqNullSafe(get(items, i - 1)))


def _to_regex_ranges(alphabet: str) -> str:
    """Convert an alphabet to regex ranges, which match faster than a list of characters."""
    codes = set(map(ord, alphabet))
    starts = sorted(code for code in codes if code - 1 not in codes)
    ends = sorted(code for code in codes if code + 1 not in codes)
    return "".join(
        f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in zip(starts, ends)
    )

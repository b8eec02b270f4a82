"""Small synthetic corpora and reference implementations for testing the operators."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from admart.runtime import create_local_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vö wé xa".split()

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = """_spare _SPARE_ document node row label bucket line line_no digest key size hit kept
    score count position found wanted rank a.b `c`""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate words of two or three syllables. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) rows."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    schema = "doc_id bigint, text string, lang string, source string"
    return create_local_dataframe(spark, padded_rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def conflicting_columns_preserved(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def edit_distance(first: Sequence, second: Sequence) -> int:
    """Compute the Levenshtein distance with unbanded dynamic programming."""
    codes = {symbol: code for code, symbol in enumerate({*first, *second})}
    second_codes = np.array([codes[symbol] for symbol in second])
    offsets = row = np.arange(len(second) + 1)
    for symbol in first:
        costs = np.minimum(row[1:] + 1, row[:-1] + (second_codes != codes[symbol]))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return int(row[-1])


def apply_random_edits(
    rng: random.Random, symbols: Sequence, num_edits: int, alphabet: Sequence
) -> list:
    """Return a copy of `symbols` with random insertions, deletions and substitutions."""
    result = list(symbols)
    for _ in range(num_edits):
        position = rng.randrange(len(result) + 1)
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        result[position : position + num_deleted] = rng.choices(
            alphabet, k=num_inserted
        )
    return result

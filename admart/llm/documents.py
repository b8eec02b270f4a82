"""Document keys, and helpers for joining operator results back to the input rows.

Operators work on narrow projections, so extra input columns never collide with their internal
column names. IDs may be null or duplicated, so a document is identified by both its ID and text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

DOCUMENT_KEY_SCHEMA = (
    "document struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>"
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def as_string(name: str) -> Column:
    """Cast a column such as `lang` or `source` to string, keeping its name."""
    return col(name).cast("string").alias(name)


def document_key() -> Column:
    """Build a non-null composite key that sorts documents by ID, with null IDs last."""
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the `document` key, a non-null `text` and any additional `columns`."""
    return docs.select(
        document_key().alias("document"), text_or_empty().alias("text"), *columns
    )


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any in the DataFrame."""
    name = "_spare"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    extra_keys: Sequence[str] = (),
    once: bool = False,
) -> tuple[DataFrame, str]:
    """Left join `results`, which must have at most one row per `document`, to the input rows.

    `extra_keys` are additional join keys, compared as strings. Returns the joined DataFrame and the
    name of the added struct column. With `once`, input rows are deduplicated on the full join key.
    """
    key_columns = [as_string(name) for name in extra_keys]
    join_key = get_unused_column_name(docs)
    keyed_docs = docs.withColumn(
        join_key, struct(document_key().alias("document"), *key_columns)
    )
    result_column = get_unused_column_name(keyed_docs)
    keyed_results = results.select(
        struct("document", *key_columns).alias(join_key),
        struct("*").alias(result_column),
    )
    left_df = keyed_docs.dropDuplicates([join_key]) if once else keyed_docs
    return left_df.join(keyed_results, join_key, "left").drop(join_key), result_column

"""Corpus jobs, each applying one operator to a full table in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from admart.llm import exact_dedup, neighbours
from admart.llm.documents import text_or_empty
from admart.llm.html_text import extract_text
from admart.llm.line_dedup import dedup_lines
from admart.llm.mixing import plan_mix
from admart.llm.near_dedup import cluster_near_duplicates
from admart.llm.packing import pack_documents
from admart.llm.secret_scan import ENTROPY_KIND, KNOWN_PATTERNS, scan_secrets
from admart.llm.sharding import SlotMapStore, plan_shards
from admart.llm.steps import checkpoint_and_cleanup
from admart.llm.tables import held_out, read_table, read_training_labels
from admart.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from admart.operators.ordering import with_neighbours
from admart.runtime import make_unique_path

QUERY_ID_MODULUS = 20


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product of each vector with an id divisible by 20."""
    vectors = read_table(spark, source_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def shard_manifest(
    spark: SparkSession,
    source_dir: str,
    map_dir: str | None = None,
    shard_count: int = 8,
) -> DataFrame:
    """Assign each document a `shard` and a zero-based `slot` in it, balancing shards by byte size.

    A document's size is its UTF-8 length plus a separator, and null text is treated as empty.
    Identical texts share a shard unless they would fill half of it. The slot map is stored in
    `map_dir`; an existing map is rebalanced and saved as the next version. `grown_shard` is null
    because shard assignment depends on the map, not on the id alone.
    """
    text = text_or_empty()
    records = checkpoint_and_cleanup(
        read_table(spark, source_dir, "documents").select(
            "doc_id",
            (octet_length(text).cast("bigint") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
        )
    )
    store = SlotMapStore(spark, map_dir or make_unique_path(spark, "slot-maps"))
    if previous_map := store.load():
        slot_map = previous_map.rebalanced(
            previous_map.measure(records, col("size")), shard_count
        )
    else:
        slot_map = plan_shards(records, shard_count, col("size"), key="text_hash")
    store.save(slot_map)

    order_cols = ["virtual_slot", "text_hash", "doc_id"]
    return with_neighbours(
        slot_map.assign(records), ["shard"], order_cols, ["size"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        (col("position") - 1).alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's secret counts per known kind, a digest of those spans, and all spans.

    Spans are formatted as `kind:start:end`. The report never includes the secret values.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    known_spans = F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
    return scan_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *[count_secrets(pattern.kind) for pattern in KNOWN_PATTERNS],
        sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, source_dir, "documents"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from each document and report the number removed."""
    return dedup_lines(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def packing_manifest(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    return pack_documents(
        read_table(spark, source_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and flag the one to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    docs = read_table(spark, source_dir, "documents")
    return score_toxicity(docs, read_training_labels(spark, source_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "lang",
        "threshold",
        "rejected",
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(read_table(spark, source_dir, "pages")).select(
        "page_id", "url", "text"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan the words to sample from each document for a source mix weighted 5, 2, 1, 5, ..."""
    return plan_mix(read_table(spark, source_dir, "documents"))

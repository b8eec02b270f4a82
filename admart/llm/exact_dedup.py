"""Exact deduplication using a sharded cuckoo filter index that supports inserts and deletes.

Texts are duplicates if they are identical after removing whitespace. Each text's SHA-256 digest is
looked up in its shard's filter. A miss guarantees that the text is new. A hit may be a false
positive, so it is verified by comparing contents, but only within that digest's bucket.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from admart.llm.cuckoo import CuckooFilter
from admart.llm.documents import text_or_empty
from admart.llm.steps import checkpoint_and_cleanup
from admart.operators.joins import lookup_join
from admart.runtime import create_local_dataframe
from admart.sources.files import HadoopFileSystem

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
MIN_SHARDS = 1024
DIGESTS_PER_SHARD = 250_000
PROBES_PER_STEP = 4096
MAX_COMBINER_ENTRIES = 500_000

SHARD_SCHEMA = "shard int, table binary, keys array<binary>"
CONTENT_SCHEMA = "digest binary, doc_id bigint, chars int, content string"

ShardOperation = Callable[[CuckooFilter, set[bytes], list[bytes]], set[bytes]]


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find duplicates in a corpus by inserting it into an empty index; see `ContentIndex.insert`."""
    return ContentIndex.empty(docs.sparkSession, docs.count()).insert(docs)[1]


@dataclass(frozen=True)
class ContentIndex:
    """An immutable index of the documents in a corpus. Updates return a new index.

    `shards` holds each shard's filter and its stored digests. `content` holds the documents.
    """

    shard_count: int
    shards: DataFrame
    content: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int = 0) -> "ContentIndex":
        """Create an empty index sharded for the expected corpus size. Filters grow as needed."""
        shard_count = max(MIN_SHARDS, math.ceil(expected_documents / DIGESTS_PER_SHARD))
        return cls(
            shard_count,
            create_local_dataframe(spark, [], SHARD_SCHEMA),
            create_local_dataframe(spark, [], CONTENT_SCHEMA),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ContentIndex":
        """Load an index that was fully written by `save`."""
        metadata = HadoopFileSystem(spark).read_json(f"{folder}/index.json")
        if metadata is None:
            raise FileNotFoundError(f"There is no complete index in {folder}.")
        shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
        content = spark.read.schema(CONTENT_SCHEMA).parquet(f"{folder}/content")
        return cls(metadata["shard_count"], shards, content)

    def save(self, folder: str) -> None:
        """Write the index to a new folder, with the contents clustered by digest.

        An unsaved index reads its contents from the DataFrames that were inserted.
        """
        self.shards.write.parquet(f"{folder}/shards")
        clustered = self.content.hint("rebalance", "digest").sortWithinPartitions(
            "digest"
        )
        clustered.write.parquet(f"{folder}/content")
        fs = HadoopFileSystem(self.shards.sparkSession)
        fs.write_json(f"{folder}/index.json", {"shard_count": self.shard_count})

    def insert(self, docs: DataFrame) -> tuple["ContentIndex", DataFrame]:
        """Insert rows of `doc_id` and `text`; return the new index and a dedup result for each row.

        Among duplicates in the index, the text with the most code points is kept. Ties are broken
        by smallest `doc_id` (nulls last), then by preferring already indexed rows; only one of any
        repeated rows is kept. Results have `doc_id`, `keep_id`, `group_size`, `kept` and
        `text_sha256`. Null, empty and blank texts are equal, and long texts are not truncated.
        Other columns are ignored. Empty input produces no results.
        """
        new_entries = _build_index_entries(docs)
        shards = self._visited(self.shards, new_entries, _probe_and_insert)
        all_entries = self.content.withColumn("new", lit(False)).unionByName(
            new_entries.withColumn("new", lit(True))
        )
        candidates = checkpoint_and_cleanup(
            lookup_join(
                all_entries,
                _explode_hits(shards).withColumn("hit", lit(True)),
                ["digest"],
            )
            .filter(col("new") | col("hit"))
            .withColumn("content", when(col("hit"), col("content")))
            .withColumn("row", monotonically_increasing_id())
        )
        precedence = struct(-col("chars"), isnull("doc_id"), "doc_id", "new", "row")
        groups = (
            candidates.filter("hit")
            .groupBy("digest", "content")
            .agg(F.min(precedence).alias("best"), F.count("*").alias("copies"))
        )
        results = lookup_join(
            candidates.filter("new"), groups, ["digest", "content"]
        ).select(
            "doc_id",
            when(col("hit"), col("best.doc_id"))
            .otherwise(col("doc_id"))
            .alias("keep_id"),
            coalesce("copies", lit(1)).alias("group_size"),
            coalesce(col("best.row") == col("row"), lit(True)).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
        return (
            replace(self, shards=shards.drop("hits"), content=all_entries.drop("new")),
            results,
        )

    def delete(self, doc_ids: DataFrame) -> "ContentIndex":
        """Delete documents by `doc_id`, along with any digests that are no longer referenced.

        Unknown ids are ignored, and a null id deletes all documents whose id is null.
        """
        ids = doc_ids.select("doc_id").distinct()
        remaining = lookup_join(self.content, ids, ["doc_id"], "left_anti")
        deleted = lookup_join(self.content, ids, ["doc_id"], "left_semi")
        orphaned_digests = (
            deleted.select("digest")
            .distinct()
            .subtract(remaining.select("digest").distinct())
        )
        shards = self._visited(self.shards, orphaned_digests, _delete_digests)
        return replace(self, shards=shards.drop("hits"), content=remaining)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` of each row whose text is indexed, without reading stored keys."""
        queries = _build_index_entries(docs)
        filters = self.shards.withColumn("keys", array().cast("array<binary>"))
        hits = _explode_hits(self._visited(filters, queries, _probe))
        buckets = (
            self.content.join(hits, "digest").select("digest", "content").distinct()
        )
        return lookup_join(queries, buckets, ["digest", "content"], "left_semi").select(
            "doc_id"
        )

    def _shard(self) -> Column:
        return pmod(xxhash64("digest"), lit(self.shard_count)).cast("int")

    def _visited(
        self, shards: DataFrame, entries: DataFrame, operation: ShardOperation
    ) -> DataFrame:
        """Apply `operation` to each shard and its digests; return updated shards with `hits`."""

        def process_shard(
            key: tuple, shard_digests: pa.Table, state: pa.Table
        ) -> pa.Table:
            cuckoo = CuckooFilter(*state["table"].to_pylist())
            keys = set(*state["keys"].to_pylist())
            hits = operation(cuckoo, keys, shard_digests["digest"].to_pylist())
            digest_list_type = pa.list_(pa.binary())
            return pa.table(
                {
                    "shard": pa.array(key, pa.int32()),
                    "table": [cuckoo.to_bytes()],
                    "keys": pa.array([sorted(keys)], digest_list_type),
                    "hits": pa.array([sorted(hits)], digest_list_type),
                }
            )

        digests = entries.select("digest").mapInArrow(_combine_digests, "digest binary")
        by_shard = digests.withColumn("shard", self._shard()).groupBy("shard")
        cogrouped = by_shard.cogroup(shards.groupBy("shard"))
        return checkpoint_and_cleanup(
            cogrouped.applyInArrow(process_shard, f"{SHARD_SCHEMA}, hits array<binary>")
        )


def _build_index_entries(docs: DataFrame) -> DataFrame:
    normalised = docs.select(
        col("doc_id").cast("bigint"),
        length(text_or_empty()).alias("chars"),
        regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "").alias("content"),
    )
    return normalised.select(unhex(sha2("content", 256)).alias("digest"), "*")


def _explode_hits(shards: DataFrame) -> DataFrame:
    return shards.select(explode("hits").alias("digest"))


def _combine_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine digests map-side to reduce the shuffle: two occurrences suffice to flag a duplicate."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        if len(counts) > MAX_COMBINER_ENTRIES:
            counts.clear()
        keep_mask = []
        for digest in batch["digest"].to_pylist():
            counts[digest] += 1
            keep_mask.append(counts[digest] <= 2)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def _probe(cuckoo: CuckooFilter, keys: set[bytes], digests: list[bytes]) -> set[bytes]:
    return set(compress(digests, cuckoo.contains(digests)))


def _probe_and_insert(
    cuckoo: CuckooFilter, keys: set[bytes], digests: list[bytes]
) -> set[bytes]:
    """Probe for each digest, then insert it. Return the hits, which may include false positives."""
    hits: set[bytes] = set()
    for start in range(0, len(digests), PROBES_PER_STEP):
        batch_counts = Counter(digests[start : start + PROBES_PER_STEP])
        hits |= _probe(cuckoo, keys, list(batch_counts))
        # A false positive needs its own entry, or deleting the colliding digest would remove it.
        new_digests = [
            digest
            for digest in batch_counts
            if digest not in hits or digest not in keys
        ]
        keys.update(new_digests)
        if not cuckoo.insert(new_digests):
            cuckoo.grow(keys)
        hits |= _probe(
            cuckoo,
            keys,
            [digest for digest, count in batch_counts.items() if count > 1],
        )
    return hits


def _delete_digests(
    cuckoo: CuckooFilter, keys: set[bytes], digests: list[bytes]
) -> set[bytes]:
    existing = keys.intersection(digests)
    cuckoo.delete(sorted(existing))
    keys -= existing
    return existing

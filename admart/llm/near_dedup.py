"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Each document is represented as a sequence of shingles (lower-cased word 5-grams). A sketch holds
the few lowest-hashing shingles, each tagged with its occurrence index, in text order
(Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).
Sketches collide only if documents share content in the same order. Documents that collide on any
sketch are aligned, and linked if their edit similarity meets the threshold. Boilerplate shared by
many different documents creates hot buckets, which are pruned in linear time by counting shingles.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from admart.llm import buckets
from admart.llm.alignment import bounded_edit_distance
from admart.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
    join_document_results,
)
from admart.llm.steps import checkpoint_and_cleanup
from admart.llm.words import GOLDEN_RATIO, Words, mix64, split_batches
from admart.operators.components import connected_components
from admart.operators.joins import lookup_join

HASH_BATCH_SIZE = 1 << 20
# Above this many tile rows, counting a bucket's shingles is cheaper than replicating its texts.
HOT_BUCKET_TILE_ROWS = 2


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash sketching and similarity settings for near-duplicate detection.

    The edit similarity of two shingle sequences is 1 - edit distance / length of the longer one.
    `miss_rate` is the probability that two long texts exactly at the threshold share no sketch. It
    drops quickly above the threshold and is higher for texts with only a few shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_shingles: int = 4
    miss_rate: float = 0.001

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1.")

    @property
    def sketch_count(self) -> int:
        collision_prob = (self.threshold / (2 - self.threshold)) ** self.sketch_shingles
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle hashes. A text shorter than a shingle yields a single hash."""
        words = Words(texts)
        for hashes in words.by_text(words.hashes()):
            width = min(self.shingle_words, len(hashes))
            sequence = np.zeros(len(hashes) - width + 1, np.uint64)
            for offset in range(width):
                sequence = (
                    sequence * GOLDEN_RATIO + hashes[offset : offset + len(sequence)]
                )
            yield sequence

    def sketches(self, sequences: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each sequence's sketches: hashes of its lowest-hashing shingles in text order."""
        seeds = mix64(np.arange(1, self.sketch_count + 1, dtype=np.uint64))[:, None] | 1
        position_weights = (
            mix64(seeds + np.arange(self.sketch_shingles, dtype=np.uint64)) | 1
        )
        for sequence in sequences:
            occurrences = _hash_shingle_occurrences(sequence)
            k = min(self.sketch_shingles, len(occurrences))
            bottom_k = np.empty((len(seeds), k), np.intp)
            batch_size = max(HASH_BATCH_SIZE // len(occurrences), 1)
            for start in range(0, len(seeds), batch_size):
                hashes = seeds[start : start + batch_size] * occurrences
                bottom_k[start : start + batch_size] = np.argpartition(hashes, k - 1)[
                    :, :k
                ]
            yield (occurrences[np.sort(bottom_k)] * position_weights[:, :k]).sum(
                axis=1
            ).view(np.int64)

    def edits_allowed(self, max_length: np.ndarray | int) -> np.ndarray:
        # The epsilon prevents rounding error from excluding a pair exactly at the threshold.
        return np.floor(max_length * (1 - self.threshold) + 1e-9)

    def similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        max_edits = int(self.edits_allowed(max(len(first), len(second))))
        return (
            bounded_edit_distance(first.tolist(), second.tolist(), max_edits)
            is not None
        )


def cluster_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    tile_bytes: int = buckets.TILE_SIDE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` for every row of `doc_id` and `text`.

    A cluster is a connected component of the similarity graph. Its `class_id` is its smallest
    `doc_id` (null only if all are null), and exactly one row with that id is marked `kept`, even
    among duplicate rows. Null, empty and blank texts form one cluster. Texts shorter than a shingle
    match only texts with the same words, and long texts are aligned without truncation. Other
    columns are ignored. Empty input returns no rows.
    """
    return _assign_clusters(docs, method, tile_bytes).select(
        "document.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by `cluster_near_duplicates`."""
    canonical_docs = (
        _assign_clusters(docs, method, buckets.TILE_SIDE_BYTES)
        .filter("kept")
        .select("document")
    )
    joined, result_col = join_document_results(
        docs, checkpoint_and_cleanup(canonical_docs), once=True
    )
    return joined.filter(isnotnull(result_col)).drop(result_col)


def _assign_clusters(
    docs: DataFrame, method: OrderMinHash, tile_bytes: int
) -> DataFrame:
    doc_sketches = checkpoint_and_cleanup(
        _compute_sketches(docs, method).withColumn("row", monotonically_increasing_id())
    )
    digest_groups = doc_sketches.groupBy("digest").agg(
        F.min(struct("document", "row", "sketches")).alias("first"),
        count("*").alias("copies"),
    )
    distinct_docs = buckets.assign_node_ids(
        digest_groups.select("digest", "copies", "first.*"), "document"
    )
    labels = _label_connected_components(
        checkpoint_and_cleanup(_find_candidates(docs, distinct_docs)),
        method,
        tile_bytes,
    )

    labelled = _attach_labels(distinct_docs.drop("sketches"), labels)
    clusters = labelled.groupBy("label").agg(
        F.min(struct("node", "document.doc_id", "row")).alias("keeper"),
        F.sum("copies").alias("class_size"),
    )
    clusters_by_digest = lookup_join(
        labelled.select("digest", "label"), clusters, ["label"]
    )
    return doc_sketches.join(clusters_by_digest, "digest").select(
        "document",
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("keeper.row")).alias("kept"),
    )


def _compute_sketches(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Compute each document's sketches and a digest of its shingle sequence."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sequences = list(method.shingles(batch["text"]))
            digests = [hashlib.sha256(sequence).digest()[:16] for sequence in sequences]
            sketches = list(method.sketches(sequences))
            yield pa.record_batch(
                {"document": batch["document"], "digest": digests, "sketches": sketches}
            )

    schema = f"{DOCUMENT_KEY_SCHEMA}, digest binary, sketches array<bigint>"
    return select_keyed_texts(docs).mapInArrow(sketch_batches, schema)


def _hash_shingle_occurrences(sequence: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences."""
    sorted_shingles = np.sort(sequence)
    prior_counts = np.zeros(len(sequence), np.uint64)
    if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        run_starts = np.searchsorted(sorted_shingles, sorted_shingles)
        prior_counts[np.argsort(sequence, kind="stable")] = (
            np.arange(len(sequence)) - run_starts
        )
    return mix64(sequence + prior_counts)


def _find_candidates(docs: DataFrame, distinct_docs: DataFrame) -> DataFrame:
    """Return the distinct documents that share a sketch with another, along with their texts."""
    postings = distinct_docs.select(
        "node", explode("sketches").alias("bucket"), lit(True).alias("indexed")
    )
    collisions = distinct_docs.select("node", "document").join(
        buckets.find_bucket_collisions(postings), "node"
    )
    candidates = select_keyed_texts(docs).join(
        checkpoint_and_cleanup(collisions), "document"
    )
    return candidates.drop("document").dropDuplicates(["node"])


def _label_connected_components(
    candidates: DataFrame, method: OrderMinHash, tile_bytes: int
) -> DataFrame:
    """Assign the same `label` to all nodes in a connected component.

    Edges to bucket leaders provide provisional labels. Nodes without their bucket's most common
    label are then compared with all its members, so no edge that could merge clusters is missed.
    """

    def match_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", "leader_text"):
            sequences = method.shingles(batch["text"]), method.shingles(
                batch["leader_text"]
            )
            yield batch.select(["node", "leader"]).filter(
                list(map(method.similar, *sequences))
            )

    pairs = buckets.pair_with_leaders(candidates).repartition("node")
    edges = pairs.mapInArrow(match_leaders, "node bigint, leader bigint")
    edges = checkpoint_and_cleanup(edges.toDF("node", "other"))
    labels = checkpoint_and_cleanup(_propagate_min_labels(edges))

    members = _attach_labels(buckets.select_followers(candidates), labels)
    dominant_labels = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(F.max(struct("count", "label"))["label"].alias("usual"))
    )
    role_flags = {"seeks": col("label") != col("usual"), "offered": lit(True)}
    members = checkpoint_and_cleanup(
        lookup_join(members, dominant_labels, ["bucket"])
        .withColumns(role_flags)
        .drop("usual")
    )
    members = prune_unmatchable_probes(
        members, candidates.select("node", "text"), method, tile_bytes
    )
    tiles = buckets.replicate_to_tiles(members, tile_bytes).join(
        candidates.select("node", "text"), "node"
    )
    tile_edges = checkpoint_and_cleanup(
        buckets.links_in_tiles(tiles.drop("node"), partial(_link_tile, method))
    )

    half_labelled_edges = (
        _attach_labels(edges, labels).select("other", "label").toDF("node", "other")
    )
    label_edges = _attach_labels(half_labelled_edges, labels).select("label", "other")
    components = connected_components(
        label_edges.union(tile_edges).toDF("left", "right")
    )
    relabelled = lookup_join(
        _attach_labels(candidates.select("node"), labels),
        components.toDF("label", "merged"),
        ["label"],
    )
    return checkpoint_and_cleanup(
        relabelled.select("node", coalesce("merged", "label").alias("label"))
    )


def prune_unmatchable_probes(
    members: DataFrame, texts: DataFrame, method: OrderMinHash, tile_bytes: int
) -> DataFrame:
    """Drop probe rows in hot buckets that cannot match any node with a different `label`.

    `members` has the input schema of `buckets.replicate_to_tiles`, and `texts` maps each `node` to
    its `text`. Each shingle that occurs under no other label costs one edit, so a text with too
    many of them can be dropped without losing an edge.
    """
    hot_buckets = checkpoint_and_cleanup(
        buckets.plan_tile_grids(members, tile_bytes)
        .filter(col("rows") > HOT_BUCKET_TILE_ROWS)
        .select("bucket", lit(True).alias("crowded"))
    )
    if hot_buckets.isEmpty():
        return members
    flagged = lookup_join(members, hot_buckets, ["bucket"])
    hot_nodes = (
        flagged.filter("crowded")
        .groupBy("node", "label")
        .agg(bool_or("seeks").alias("seeks"))
    )
    postings = _build_shingle_postings(
        checkpoint_and_cleanup(hot_nodes.join(texts, "node")), method
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg((F.min("label") != F.max("label")).alias("shared"))
        .filter("shared")
    )
    matchable_flags = (
        lookup_join(
            postings.filter("seeks"),
            shared_shingles.hint("shuffle_hash"),
            ["shingle"],
            "inner",
        )
        .groupBy("node")
        .agg((count("*") >= F.max("needed")).alias("hopeful"))
    )
    joined = lookup_join(flagged, checkpoint_and_cleanup(matchable_flags), ["node"])
    return checkpoint_and_cleanup(
        joined.filter("crowded IS NULL OR NOT seeks OR hopeful").select(members.columns)
    )


def _build_shingle_postings(nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return one row per `shingle` occurrence, with the minimum overlap `needed` for a match."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            sequences = map(_hash_shingle_occurrences, method.shingles(batch["text"]))
            shingles = pa.array([sequence.view(np.int64) for sequence in sequences])
            sizes = shingles.value_lengths().to_numpy()
            min_overlap = pa.array(
                (sizes - method.edits_allowed(sizes)).astype(np.int64)
            )
            with_overlap = batch.drop_columns("text").append_column(
                "needed", min_overlap
            )
            yield with_overlap.append_column("shingle", shingles)

    schema = (
        "node bigint, label bigint, seeks boolean, needed bigint, shingle array<bigint>"
    )
    node_shingles = nodes.select("node", "label", "seeks", "text").mapInArrow(
        extract_shingles, schema
    )
    return node_shingles.withColumn("shingle", explode("shingle"))


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest nearby node id. Edges point from higher to lower ids."""
    parents = edges.groupBy("node").agg(F.min("other").alias("label"))
    undirected_edges = edges.union(edges.select("other", "node"))
    return (
        _attach_labels(undirected_edges, parents)
        .groupBy(col("other").alias("node"))
        .agg(F.min(least("other", "label")).alias("label"))
    )


def _attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's `label`, defaulting to its own node id."""
    return lookup_join(df, labels, ["node"]).withColumn(
        "label", coalesce("label", "node")
    )


def _link_tile(
    method: OrderMinHash,
    label: Sequence[int],
    text: Sequence[str],
    seeks: Sequence[bool],
    offered: Sequence[bool],
) -> Iterator[tuple[int, int]]:
    """Yield enough edges between labels to connect all similar members of a tile.

    A pair is aligned only if it is not already connected and has enough shingles in common.
    """
    sequences = list(method.shingles(pa.array(text, pa.large_string())))
    sizes = np.array([len(sequence) for sequence in sequences])
    starts = np.cumsum(sizes) - sizes
    occurrences = np.concatenate(
        [_hash_shingle_occurrences(sequence) for sequence in sequences]
    )
    _, shingle_ids, doc_freqs = np.unique(
        occurrences, return_inverse=True, return_counts=True
    )
    unshared_counts = np.add.reduceat(doc_freqs[shingle_ids] == 1, starts)
    is_matchable = unshared_counts <= method.edits_allowed(sizes)

    labels = np.array(label)
    is_candidate = is_matchable & offered
    for probe in np.flatnonzero(is_matchable & seeks):
        in_probe = np.zeros(len(doc_freqs), bool)
        in_probe[shingle_ids[starts[probe] : starts[probe] + sizes[probe]]] = True
        max_lengths = np.maximum(sizes, sizes[probe])
        min_edits = max_lengths - np.add.reduceat(in_probe[shingle_ids], starts)
        for candidate in np.flatnonzero(
            is_candidate & (min_edits <= method.edits_allowed(max_lengths))
        ):
            probe_label = int(labels[probe])
            candidate_label = int(labels[candidate])
            if probe_label != candidate_label and method.similar(
                sequences[probe], sequences[candidate]
            ):
                labels[labels == candidate_label] = probe_label
                yield probe_label, candidate_label

"""Approximate maximum inner product search over learned partitions.

A router is fitted on a bounded sample and assigns each vector to one partition. Each query probes
the partitions that the router scores highest for it, and their vectors are ranked exactly. The
number of probes is calibrated by measuring recall against a brute-force search over all vectors.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
    xxhash64,
)

from admart.llm.buckets import replicate_to_tiles
from admart.llm.routing import Router
from admart.llm.steps import checkpoint_and_cleanup

log = logging.getLogger(__name__)

SAMPLE_ROWS = 16_384
SAMPLE_ROWS_PER_PARTITION = 32
RECALL_QUERIES = 256
TILE_SIDE_BYTES = 8 << 20
QUERY_BATCH_SIZE = 64


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 20, recall: float = 0.95
) -> DataFrame:
    """Index the vectors and search them, probing enough partitions to reach the target recall.

    Both DataFrames need `vec_id` and `embedding`. Returns the columns of `LearnedIndex.search`,
    plus the number of `probes` and the `measured_recall` from `LearnedIndex.recall_by_probes`.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1.")
    index = LearnedIndex.build(vectors)
    recall_curve = index.recall_by_probes(queries, count)
    probes = int(np.searchsorted(recall_curve, recall)) + 1
    measured_recall = float(recall_curve[probes - 1])
    log.info(
        "Probing %d of %d partitions gives a recall of %.3f.",
        probes,
        len(recall_curve),
        measured_recall,
    )
    results = index.search(queries, count, probes)
    return results.withColumns(
        {"probes": lit(probes), "measured_recall": lit(measured_recall)}
    )


@dataclass(frozen=True)
class LearnedIndex:
    """A vector index: the router, valid vectors with their partition `bucket`, and partition sizes.

    Vectors and queries are skipped if their id is null or their embedding is null, empty, all
    zeros, or contains a null or non-finite component. Shorter vectors are zero-padded. Other
    columns are ignored.
    """

    router: Router
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
    ) -> "LearnedIndex":
        """Fit on at most `sample_rows` vectors, and index all n in about sqrt(n) / 4 partitions."""
        valid_vectors = _select_valid_vectors(vectors)
        sample_df = valid_vectors.orderBy(xxhash64(lit(seed), "node")).limit(
            sample_rows
        )
        sample = _to_padded_matrix(sample_df.select("vector").toArrow()["vector"])
        target_partitions = min(
            math.sqrt(valid_vectors.count()) / 4,
            len(sample) / SAMPLE_ROWS_PER_PARTITION,
        )
        levels = round(math.log2(max(target_partitions, 1)))
        router = Router.fit(sample if len(sample) else np.ones((1, 1)), levels, seed)

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bucket_ids = router.logits(_to_padded_matrix(batch["vector"])).argmax(
                    axis=1
                )
                yield batch.append_column("bucket", pa.array(bucket_ids))

        rows = checkpoint_and_cleanup(
            valid_vectors.mapInArrow(assign_buckets, _routed_schema(valid_vectors))
        )
        counts = dict(rows.groupBy("bucket").count().collect())
        sizes = np.array(
            [counts.get(bucket, 0) for bucket in range(router.partition_count)]
        )
        return cls(router, rows, sizes)

    def search(
        self,
        queries: DataFrame,
        count: int,
        probes: int,
        tile_bytes: int = TILE_SIDE_BYTES,
    ) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top matches.

        The score is the double-precision inner product, with ties broken by the smaller id. Vectors
        with the query's id are excluded. A query probes extra partitions until it has `count`
        candidates, so it returns fewer only if the index is exhausted. Queries are deduplicated,
        but each copy of a duplicate vector can be returned. Large or heavily probed partitions are
        split into tiles. Returns no rows if there are no queries or no vectors.
        """
        router, sizes = self.router, self.sizes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), QUERY_BATCH_SIZE):
                    chunk = batch.slice(start, QUERY_BATCH_SIZE)
                    probe_order = np.argsort(
                        -router.logits(_to_padded_matrix(chunk["vector"])),
                        kind="stable",
                    )
                    prior_candidates = (
                        np.cumsum(sizes[probe_order], axis=1) - sizes[probe_order]
                    )
                    min_candidates = count + chunk["namesakes"].to_numpy()[:, None]
                    probe_mask = (np.arange(len(sizes)) < probes) | (
                        prior_candidates < min_candidates
                    )
                    replicated = chunk.drop_columns("namesakes").take(
                        np.nonzero(probe_mask)[0]
                    )
                    yield replicated.append_column(
                        "bucket", pa.array(probe_order[probe_mask])
                    )

        valid_queries = _select_valid_vectors(queries).distinct()
        id_counts = self.rows.groupBy("vec_id").agg(F.count("*").alias("namesakes"))
        routed_queries = (
            valid_queries.join(id_counts, "vec_id", "left")
            .fillna({"namesakes": 0})
            .mapInArrow(route_queries, _routed_schema(valid_queries))
        )
        members = (
            routed_queries.withColumn("seeks", lit(True))
            .unionByName(self.rows.withColumn("seeks", lit(False)))
            .withColumns({"offered": ~col("seeks"), "bytes": 8 * size("vector")})
        )

        def rerank(tile: pa.Table) -> pa.Table:
            return _search_candidates(
                count, tile.filter(tile["seeks"]), tile.filter(tile["offered"])
            )

        results = (
            replicate_to_tiles(members, tile_bytes)
            .groupBy("tile")
            .applyInArrow(rerank, _RESULT_SCHEMA)
        )
        return _keep_top_k(results, count).select("query_id", "rank", "vec_id", "score")

    def recall_by_probes(
        self, queries: DataFrame, count: int, sample_queries: int = RECALL_QUERIES
    ) -> np.ndarray:
        """Return the recall at 1, 2, ... probes, or all ones if there are no true neighbours.

        Ground truth comes from a brute-force search for at most `sample_queries` queries.
        """
        query_sample = (
            _select_valid_vectors(queries)
            .distinct()
            .orderBy("node")
            .limit(sample_queries)
            .toArrow()
        )
        exact_results = self.rows.mapInArrow(
            partial(_brute_force_search, count, query_sample), _RESULT_SCHEMA
        )
        ground_truth = (
            _keep_top_k(exact_results, count).select("query", "bucket").collect()
            if len(query_sample)
            else []
        )
        if not ground_truth:
            return np.ones(len(self.sizes))
        probe_order = np.argsort(
            -self.router.logits(_to_padded_matrix(query_sample["vector"])),
            kind="stable",
        )
        probe_ranks = dict(
            zip(query_sample["node"].to_pylist(), np.argsort(probe_order))
        )
        hits = np.bincount(
            [probe_ranks[query][bucket] for query, bucket in ground_truth],
            minlength=len(self.sizes),
        )
        return np.cumsum(hits) / len(ground_truth)


_RESULT_SCHEMA = (
    "query_id bigint, query bigint, vec_id bigint, bucket bigint, score double"
)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id`, `vector` and `node` (a hash of both) for each valid row."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda v: v != 0)
    )
    return valid_vectors.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    ).withColumn("node", xxhash64("vec_id", "vector"))


def _routed_schema(df: DataFrame) -> str:
    return f"{', '.join(map(' '.join, df.dtypes))}, bucket bigint"


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Stack vectors as rows of doubles, zero-padded to the longest and to at least `min_width`."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix


def _keep_top_k(results: DataFrame, count: int) -> DataFrame:
    """Keep the top `count` rows per query. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        desc("score"), "vec_id"
    )
    ranked = results.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= count)


def _brute_force_search(
    count: int, queries: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _search_candidates(
            count, queries, pa.Table.from_batches([batch])
        ).to_batches()


def _search_candidates(count: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the top `count` candidates for each query.

    Rounding in a matrix product varies by position, so the product is only used to build a
    shortlist, with a tolerance. Those scores are recomputed in component order so that identical
    vectors tie.
    """
    query_matrix = _to_padded_matrix(queries["vector"])
    candidate_matrix = _to_padded_matrix(candidates["vector"], query_matrix.shape[1])[
        :, : query_matrix.shape[1]
    ]
    query_ids = np.asarray(queries["vec_id"])
    vec_ids = np.asarray(candidates["vec_id"])
    tolerances = (
        1e-10
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(candidate_matrix).max(initial=0)
    )
    results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for start in range(0, len(query_matrix) if len(vec_ids) else 0, QUERY_BATCH_SIZE):
        block = slice(start, start + QUERY_BATCH_SIZE)
        eligible = query_ids[block, None] != vec_ids
        approx_scores = np.where(
            eligible, query_matrix[block] @ candidate_matrix.T, -np.inf
        )
        kth = max(len(vec_ids) - count, 0)
        cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerances[block]
        rows, columns = np.nonzero(eligible & (approx_scores >= cutoffs[:, None]))
        scores = sum(
            left[rows] * right[columns]
            for left, right in zip(query_matrix[block].T, candidate_matrix.T)
        )
        order = np.lexsort((vec_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        results.append((start + rows[top_k], columns[top_k], scores[top_k]))
    rows, columns, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": query_ids[rows],
            "query": queries["node"].take(rows),
            "vec_id": vec_ids[columns],
            "bucket": candidates["bucket"].take(columns),
            "score": scores,
        }
    )

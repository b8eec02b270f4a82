"""Pairwise comparison within buckets of any size, without materialising the candidate pairs.

Each item has a `node` ID. It is first compared with the leader (lowest node ID) of each of its
buckets, which takes linear time and resolves groups of true duplicates. The remaining items are
compared exhaustively in tiles: each bucket is a grid of probe-side members (`seeks`) by index-side
members (`offered`), split into tiles of bounded size that are distributed across tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_union,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from admart.llm.steps import checkpoint_and_cleanup
from admart.operators.joins import lookup_join

TILE_SIDE_BYTES = 1 << 20
# Per-member overhead added to the payload size, capping a tile side at about a thousand members.
MEMBER_BYTES = 1 << 10
LINKS_PER_BATCH = 10_000

Link = tuple[int, int]


def assign_node_ids(df: DataFrame, *order: str) -> DataFrame:
    """Add a unique `node` ID that increases with the given sort order, then checkpoint."""
    return checkpoint_and_cleanup(
        df.orderBy(*order).withColumn("node", monotonically_increasing_id())
    )


def find_bucket_collisions(postings: DataFrame) -> DataFrame:
    """Find nodes that share a bucket, given postings of `node`, `bucket` and `indexed`.

    Buckets with only probes and no indexed node are ignored. Returns `node` and `meetings`, an
    array of collisions, each with the `bucket`, its `leader` and its size in `members`.
    """
    shared_buckets = (
        postings.groupBy("bucket")
        .agg(
            F.min("node").alias("leader"),
            count("*").alias("members"),
            bool_or("indexed").alias("indexed"),
        )
        .filter(col("indexed") & (col("members") > 1))
    )
    # A partition has far fewer shared buckets than postings; a hash join avoids sorting postings.
    shared_buckets = shared_buckets.hint("shuffle_hash")
    members = lookup_join(
        postings.select("node", "bucket"), shared_buckets, ["bucket"], "inner"
    )
    collision = struct("bucket", "leader", "members")
    return members.groupBy("node").agg(collect_list(collision).alias("meetings"))


def leaderless_collision(bucket: Column) -> Column:
    """Build a `meetings` entry for a bucket of unknown size with no members compared yet."""
    null = lit(None).cast("bigint")
    return struct(bucket.alias("bucket"), null.alias("leader"), null.alias("members"))


def pair_with_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each `node` and its `text` with every `leader` in `meetings` and its `leader_text`."""
    leaders = array_remove(array_distinct("meetings.leader"), col("node"))
    pairs = candidates.select("node", "text", explode(leaders).alias("leader"))
    return pairs.join(
        candidates.select("node", "text").toDF("leader", "leader_text"), "leader"
    )


def select_followers(candidates: DataFrame, *extra_columns: str) -> DataFrame:
    """Select non-leader members of each `bucket`, with their text size in `bytes`.

    Only buckets with more than two members, or with no leader, are included.
    """
    text_bytes = octet_length("text").alias("bytes")
    return (
        candidates.select("node", "meetings", text_bytes, *extra_columns)
        .select("node", "bytes", *extra_columns, inline("meetings"))
        .filter("leader IS NULL OR members > 2 AND node != leader")
        .drop("leader", "members")
    )


def plan_tile_grids(members: DataFrame, side_bytes: int) -> DataFrame:
    """Compute the tile `rows` and `columns` for each `bucket` with both probe and index members."""

    def count_blocks(role: str) -> Column:
        total_bytes = F.sum(when(col(role), col("bytes") + MEMBER_BYTES))
        return ceil(total_bytes / side_bytes)

    return (
        members.groupBy("bucket")
        .agg(
            count_blocks("seeks").alias("rows"),
            count_blocks("offered").alias("columns"),
        )
        .filter((col("rows") > 0) & (col("columns") > 0))
    )


def replicate_to_tiles(
    members: DataFrame, side_bytes: int = TILE_SIDE_BYTES
) -> DataFrame:
    """Replicate members so that each probe/index pair in a bucket appears in exactly one tile.

    Requires `bucket`, `node`, the payload size in `bytes`, and the flags `seeks` and `offered`.
    Adds `tile`, and leaves each flag set only in the tiles where the member has that role.
    """
    tile_row, tile_column = (
        pmod(xxhash64("node"), axis) for axis in ("rows", "columns")
    )

    def get_positions(
        role: str, axis: str, to_position: Callable[[Column], Column]
    ) -> Column:
        positions = transform(sequence(lit(0), col(axis) - 1), to_position)
        return when(col(role), positions).otherwise(array())

    positions = array_union(
        get_positions(
            "seeks", "columns", lambda column: tile_row * col("columns") + column
        ),
        get_positions(
            "offered", "rows", lambda row: row * col("columns") + tile_column
        ),
    )
    tile_exprs = {
        "tile": xxhash64("bucket", "place"),
        "seeks": col("seeks") & (expr("place div columns") == tile_row),
        "offered": col("offered") & (col("place") % col("columns") == tile_column),
    }
    with_grids = lookup_join(
        members, plan_tile_grids(members, side_bytes), ["bucket"], "inner"
    )
    replicated = with_grids.withColumn("place", explode(positions))
    return replicated.withColumns(tile_exprs).drop("bytes", "rows", "columns", "place")


def links_in_tiles(
    tiles: DataFrame, compare: Callable[..., Iterable[Link]]
) -> DataFrame:
    """Call `compare` with each tile's columns as kwargs; return its links as `node` and `other`."""
    column_names = [name for name in tiles.columns if name not in ("bucket", "tile")]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        links = (
            link
            for _, tile_rows in groupby(rows, itemgetter(-1))
            for link in compare(**dict(zip(column_names, zip(*tile_rows))))
        )
        while link_batch := list(islice(links, LINKS_PER_BATCH)):
            arrays = [pa.array(node_ids, pa.int64()) for node_ids in zip(*link_batch)]
            yield pa.record_batch(arrays, ["node", "other"])

    by_tile = (
        tiles.select(*column_names, "tile")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return by_tile.mapInArrow(compare_partition, "node bigint, other bigint")

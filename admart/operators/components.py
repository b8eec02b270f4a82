"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each node merges into the node with the lowest hash among itself and its neighbours. This shrinks
the graph by a constant factor per iteration regardless of topology, so even a chain of n nodes
takes about log n iterations and the total work is linear in the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from admart.operators.joins import lookup_join
from admart.runtime import materialize, ensure_checkpoint_dir
from admart.sources.warehouse import Warehouse


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns `left` and `right`.

    Returns `node` and `component` for every node that has an edge to another node. Each component
    is labelled with an arbitrary member node. Nodes may be of any orderable Spark type.
    """
    spark = edges.sparkSession
    # Write each iteration to a table. A checkpoint would retain Spark's size estimate, a product
    # over all previous joins whose digit count triples per iteration until query planning stalls.
    with Warehouse(spark, ensure_checkpoint_dir(spark)).scratch() as write_temp_table:
        edges, merge_history = write_temp_table(_simplify_edges(edges)), []
        while not edges.isEmpty():
            merge_history.append(
                write_temp_table(_choose_merge_targets(edges, seed=len(merge_history)))
            )
            edges = write_temp_table(
                _simplify_edges(_contract_edges(edges, merge_history[-1]))
            )

        labels = (
            merge_history.pop() if merge_history else edges.toDF("node", "component")
        )
        for merge_targets in reversed(merge_history):
            joined_df = lookup_join(
                merge_targets, labels.toDF("component", "final"), ["component"]
            )
            labels = joined_df.select(
                "node", coalesce("final", "component").alias("component")
            )
        return materialize(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter(col("left") != col("right"))
        .select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's merge target. High-degree nodes are pre-aggregated before the shuffle."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("left", "right")
    ]
    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        least(*hashed_endpoints).alias("lower"),
    )
    return candidates.groupBy("node").agg(F.min("lower")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        edges = lookup_join(
            edges, merge_targets.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return edges.select("new_left", "new_right").toDF("left", "right")

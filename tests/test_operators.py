"""Test the skew-safe operators against naive window and loop implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lead, lit, row_number, struct

from admart.operators.components import connected_components
from admart.operators.joins import lookup_join, with_group_totals
from admart.operators.ordering import with_neighbours, with_running_totals
from admart.runtime import create_local_dataframe
from tests.data import values


@pytest.fixture
def skewed(spark, configure):
    """Disable partition coalescing and return a DataFrame with about half its rows on one key."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(3)
    rows = [
        (
            rng.choice(("k4", f"k{rng.randrange(90)}")),
            step,
            rng.choice((None, -2, 5, 9)),
        )
        for step in range(600)
    ]
    return create_local_dataframe(spark, rows, "key string, step bigint, amount bigint")


def test_running_totals_match_global_window(skewed):
    order_by = [desc("amount"), "step"]
    actual_df = with_running_totals(
        skewed, order_by, {"rows": lit(1), "amount": "amount"}
    )
    window = Window.orderBy(*order_by)
    expected_df = skewed.select(
        "step",
        row_number().over(window).alias("rank"),
        F.sum("amount").over(window).alias("running"),
        F.sum("amount").over(Window.partitionBy()).alias("total"),
    )
    actual = values(actual_df, "step", "running_rows", "running_amount", "total_amount")
    assert actual == values(expected_df)


def test_neighbours_match_partitioned_window(skewed):
    window = Window.partitionBy("key").orderBy("step")
    row_struct = struct("step", "amount")
    expected_df = skewed.withColumns(
        {
            "position": row_number().over(window),
            "previous": lag(row_struct).over(window),
            "next": lead(row_struct).over(window),
        }
    )
    actual_df = with_neighbours(skewed, ["key"], ["step"], ["step", "amount"])
    assert values(actual_df) == values(expected_df)


def test_group_totals_match_partitioned_window(skewed):
    window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {"total": F.sum("amount").over(window), "first": F.min("step").over(window)}
    )
    aggregations = {"total": (F.sum, "amount"), "first": (F.min, "step")}
    assert values(with_group_totals(skewed, ["key"], aggregations, ["step"])) == values(
        expected_df
    )


def test_lookup_join_matches_null_keys(spark):
    df = create_local_dataframe(spark, [("a",), (None,), ("b",)], "key string")
    lookup_df = create_local_dataframe(
        spark, [("a", 1), (None, 2)], "key string, found int"
    )
    assert values(lookup_join(df, lookup_df, ["key"])) == [
        (None, 2),
        ("a", 1),
        ("b", None),
    ]
    assert values(lookup_join(df, lookup_df, ["key"], "left_anti")) == [("b",)]


def test_connected_components_match_in_memory_reference(spark):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(700)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges = chain_edges + star_edges + star_edges + random_edges + [(5000, 5000)]

    expected: list[set] = []
    for pair in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & pair]
        expected = [component for component in expected if not component & pair] + [
            pair.union(*overlapping)
        ]

    actual = defaultdict(list)
    edges_df = create_local_dataframe(spark, edges, "left int, right int")
    for node, label in values(connected_components(edges_df)):
        actual[label].append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(100_000).selectExpr("id AS left", "id + 1 AS right")
    assert values(
        connected_components(chain_df).groupBy("component").count(), "count"
    ) == [100_001]

"""Test that jobs affecting only a few rows do not shuffle the full dataset."""

import re

import pytest
from pyspark.sql import DataFrame
from admart.plans.model import FACT, store_marts
from admart.quality.differences import diff_marts
from admart.quality.jobs import dq_duplicate_keys
from admart.restatements.jobs import revision_lag_profile
from admart.restatements.merge import RestatedFact
from admart.restatements.revisions import apply_revisions
from admart.sources import dated_tables
from admart.sources.tables import read_ad_rows, read_restated_rows
from tests.compare import get_physical_plan
from tests.data import make_ad_row, make_revision, values

ROW_COUNT = 4000

# Size of a shuffled (hash, count) row, plus headroom for the few other shuffled rows.
HASH_ROW_BYTES = 26


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Execute the query and return its uncompressed shuffle bytes, counting each shuffle once."""
    df.collect()
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+).*\n.*- Exchange"
    sizes = re.findall(stage_pattern, get_physical_plan(df))
    assert sizes
    return sum(
        float(size) * {"B": 1, "KiB": 2**10, "MiB": 2**20}[unit] for size, unit in sizes
    )


@pytest.fixture
def folder(source, configure):
    """Write many distinct ad groups, one duplicated and one revised, plus a late-arriving row."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [make_ad_row(group=f"g{i}") for i in (0, *range(ROW_COUNT))]
    return source(
        rows,
        [
            make_revision(1, "2024-03-09", spend=7),
            make_revision(2, "2024-03-09", group="x"),
        ],
    )


def test_stored_md5_keys_compress_to_under_20_bytes_each(spark, warehouse):
    warehouse.write(
        "marts",
        "keys",
        spark.range(0, ROW_COUNT, 1, 1).selectExpr("md5(string(id)) AS k"),
    )
    assert warehouse.files.size(warehouse.path("marts", "keys")) < ROW_COUNT * 20


def test_merge_does_not_shuffle_unchanged_rows(spark, folder, warehouse, monkeypatch):
    fact = RestatedFact(warehouse)
    original_overwrite = dated_tables.overwrite
    shuffle_sizes = []
    fact.load(read_ad_rows(spark, folder))

    def overwrite_spy(path, df, partition_by=()):
        if partition_by:
            shuffle_sizes.append(measure_shuffle_bytes(df))
        original_overwrite(path, df, partition_by)

    monkeypatch.setattr(dated_tables, "overwrite", overwrite_spy)
    fact.merge(read_restated_rows(spark, folder))
    assert 0 < sum(shuffle_sizes) < ROW_COUNT
    assert values(fact.read(), "merge_action") == [
        "inserted",
        *["kept"] * ROW_COUNT,
        "updated",
    ]


def test_apply_revisions_shuffles_only_revised_rows(spark, folder):
    current_df = apply_revisions(
        read_ad_rows(spark, folder), read_restated_rows(spark, folder)
    )
    assert measure_shuffle_bytes(current_df) < ROW_COUNT
    assert values(current_df, "spend") == [7, *[50] * (ROW_COUNT + 1)]


def test_diff_marts_shuffles_only_hashes_of_unchanged_rows(spark, folder, warehouse):
    old_marts = store_marts(read_ad_rows(spark, folder), warehouse)
    diff_df = diff_marts(
        old_marts, {**old_marts, FACT: old_marts[FACT].filter("ad_group_id != 'g0'")}
    )
    assert measure_shuffle_bytes(diff_df) < 2 * ROW_COUNT * (HASH_ROW_BYTES + 8)
    assert values(diff_df.drop("row_key")) == [(FACT, "removed", 2, 0, 100.0, None)]


def test_duplicate_key_check_shuffles_full_keys_only_for_duplicates(spark, folder):
    duplicates_df = dq_duplicate_keys(spark, folder)
    assert measure_shuffle_bytes(duplicates_df) < ROW_COUNT * HASH_ROW_BYTES
    assert values(duplicates_df, "row_count", "grain_count") == [(2, 1)]


def test_lag_profile_shuffles_only_revised_rows(spark, folder):
    profile_df = revision_lag_profile(spark, folder)
    assert measure_shuffle_bytes(profile_df) < ROW_COUNT
    assert values(profile_df) == [("google", 5, 2, 1, 2, 1.0)]

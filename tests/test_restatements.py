"""Test upserting revisions into warehouse tables."""

import random
from pathlib import Path

import pytest

from admart.restatements import history
from admart.restatements.jobs import refresh_platform_days, upsert_restatements
from admart.restatements.merge import RestatedFact
from admart.sources.dated_tables import UpdatableTable
from admart.sources.files import HadoopFileSystem
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows
from tests.data import (
    make_ad_row,
    list_data_files,
    day,
    make_ad_df,
    make_restated_df,
    make_revision,
    values,
)


def test_older_revision_does_not_overwrite_newer_revision(spark, warehouse):
    fact = RestatedFact(warehouse, period="day")
    fact.load(
        make_ad_df(
            spark,
            [
                make_ad_row(),
                make_ad_row(),
                make_ad_row(on=day(1)),
                make_ad_row(on=None),
            ],
        )
    )
    unaffected_partition = (
        f"{warehouse.path('restated', 'fct_ad_performance')}/period={day(1)}"
    )
    files_before = list_data_files(unaffected_partition)
    keys_before = set(values(fact.read(), "ad_performance_key"))

    fact.merge(
        make_restated_df(spark, [make_revision(5, "2024-03-09", spend=70, clicks=None)])
    )
    stale_revisions = [
        make_revision(4, "2024-03-09", spend=1),
        make_revision(6, "2024-03-08", spend=2),
    ]
    fact.merge(make_restated_df(spark, stale_revisions))

    assert values(fact.read(), "merge_action", "revision_id", "cpa", "cpc") == [
        ("kept", None, 5.0, 0.5),
        ("kept", None, 5.0, 0.5),
        ("updated", 5, 7.0, None),
    ]
    assert set(values(fact.read(), "ad_performance_key")) == keys_before
    assert list_data_files(unaffected_partition) == files_before


def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, awkward_dir, warehouse
):
    rows = awkward.rows()
    revisions = awkward.generate_revisions(rows)
    random.Random(1).shuffle(revisions)
    fact = RestatedFact(warehouse)
    fact.load(make_ad_df(spark, rows))
    for batch in (revisions[::3], revisions[1::3], revisions[::3], revisions[2::3]):
        fact.merge(make_restated_df(spark, batch))
    expected_df = upsert_restatements(spark, awkward_dir)
    assert_same_rows(fact.read().select(*expected_df.columns), expected_df)


def test_upsert_can_be_retried_after_failure_during_file_replacement(
    spark, awkward_dir, warehouse, monkeypatch
):
    def failing_move(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopFileSystem, "move", failing_move)
        upsert_restatements(spark, awkward_dir, warehouse.root)
    merged_df = upsert_restatements(spark, awkward_dir, warehouse.root)
    assert_matches_sql(merged_df, upsert_restatements, awkward_dir)


def test_upsert_rerun_rewrites_no_files_until_input_changes(spark, source, warehouse):
    source_dir = source(
        [make_ad_row()],
        [make_revision(1, "2024-03-06"), make_revision(2, "2024-03-06", group=None)],
    )
    table_path = warehouse.path("restated", "fct_ad_performance")
    upsert_restatements(spark, source_dir, warehouse.root)
    files_before = list_data_files(table_path)
    upsert_restatements(spark, source_dir, warehouse.root)
    assert list_data_files(table_path) == files_before
    assert values(warehouse.read("restated", "unusable_revisions"), "revision_id") == [
        2
    ]

    source([make_ad_row(group="late")])
    reloaded_df = upsert_restatements(spark, source_dir, warehouse.root)
    assert_matches_sql(reloaded_df, upsert_restatements, source_dir)


def test_new_files_rewrite_only_affected_partitions_once(
    spark, source, warehouse, monkeypatch
):
    rows = [make_ad_row(on=day(offset)) for offset in (0, 30, 60)]
    source_dir = source(
        rows, [make_revision(1, "2024-04-09", on=day(30), group="late")]
    )
    table_path = warehouse.path("restated", "fct_ad_performance")
    upsert_restatements(spark, source_dir, warehouse.root)
    files_before = list_data_files(table_path)
    original_rewrite = UpdatableTable.rewrite
    calls = []
    monkeypatch.setattr(
        UpdatableTable,
        "rewrite",
        lambda *args: calls.append(args) or original_rewrite(*args),
    )

    late_rows = [
        make_ad_row(on=day(30), group="late"),
        make_ad_row(on=day(31)),
        make_ad_row(on=None),
    ]
    source(late_rows, [make_revision(2, "2024-04-10", on=day(31), spend=7)])
    merged_df = upsert_restatements(spark, source_dir, warehouse.root)
    assert_matches_sql(merged_df, upsert_restatements, source_dir)
    changed_partitions = {
        path.split("/")[0] for path in list_data_files(table_path) ^ files_before
    }
    assert changed_partitions == {
        "period=2024-04-01",
        "period=__HIVE_DEFAULT_PARTITION__",
    }
    assert len(calls) == 1


@pytest.mark.parametrize("job", [upsert_restatements, refresh_platform_days])
def test_overwritten_raw_file_triggers_full_reload(spark, source, warehouse, job):
    source_dir = source([make_ad_row()])
    (first_file,) = Path(source_dir, "raw_google_ads.parquet").iterdir()
    source([make_ad_row(on=day(40), spend=3)])
    job(spark, source_dir, warehouse.root)
    (second_file,) = set(first_file.parent.iterdir()) - {first_file}
    first_file.write_bytes(second_file.read_bytes())
    assert_matches_sql(job(spark, source_dir, warehouse.root), job, source_dir)


def test_incremental_refresh_matches_full_refresh_after_late_data(
    spark, source, warehouse
):
    source_dir = source(
        [make_ad_row(on=day(n)) for n in range(4)],
        [make_revision(1, "2025-01-02", on=day(3))],
    )
    table_path = warehouse.path("restated", "agg_platform_day")
    refresh_platform_days(spark, source_dir, warehouse.root)
    files_before = list_data_files(table_path)

    source([make_ad_row("tiktok", day(1))], [make_revision(2, "2024-12-30", spend=999)])
    incremental_df = refresh_platform_days(
        spark, source_dir, warehouse.root, new_since="2025-02-01"
    )
    assert_same_rows(
        incremental_df, refresh_platform_days(spark, source_dir, new_since="2025-02-01")
    )
    assert 999 in values(incremental_df, "spend") and not any(
        values(incremental_df, "refreshed")
    )
    changed_partitions = {
        path.split("/")[0] for path in list_data_files(table_path) ^ files_before
    }
    assert changed_partitions == {f"ad_date={day(0)}", f"ad_date={day(1)}"}


def test_refresh_rewrites_only_partitions_with_new_revisions(spark, source, warehouse):
    rows = [
        make_ad_row(platform, day(offset))
        for platform in ("google", "tiktok")
        for offset in (0, 1)
    ]
    source_dir = source(rows, [make_revision(1, "2024-12-31 23:59:59", spend=10)])
    table_path = warehouse.path("restated", "agg_platform_day")
    refresh_platform_days(spark, source_dir, warehouse.root)
    files_before = list_data_files(table_path)

    source(revisions=[make_revision(2, "2025-01-01", on=day(1), spend=150)])
    for _ in range(2):
        rollup_df = refresh_platform_days(spark, source_dir, warehouse.root)
    assert {
        path.split("/")[0] for path in list_data_files(table_path) ^ files_before
    } == {f"ad_date={day(1)}"}
    assert values(rollup_df.filter("refreshed"), "spend_pct_of_day") == [0.25, 0.75]
    assert_matches_sql(rollup_df, refresh_platform_days, source_dir)


@pytest.mark.parametrize(
    "received, closed", [("2024-04-03 23:59:59", 7), ("2024-04-04", 100)]
)
def test_month_end_close_cutoff_is_start_of_fourth_day(spark, received, closed):
    restated_df = make_restated_df(spark, [make_revision(1, received, spend=7)])
    snapshots_df = history.compute_monthly_snapshots(
        make_ad_df(spark, [make_ad_row(), make_ad_row()]), restated_df
    )
    assert values(snapshots_df, "first_spend", "closed_spend", "final_spend") == [
        (100, closed, 7)
    ]

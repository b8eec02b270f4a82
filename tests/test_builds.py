"""Test builds, restarts, releases and the end-to-end pipeline from files to exports."""

from pathlib import Path

import pytest
from admart.plans.dashboard import files_to_dashboard
from admart.plans.marts import build_marts, kpi_rollup
from admart.plans.model import FACT, MARTS
from admart.plans.publishing import publish_catalog_layers
from admart.plans.resume import ResumableBuild
from admart.sources.warehouse import Warehouse
from tests.data import (
    make_ad_row,
    list_data_files,
    day,
    make_delivery,
    make_csv_line,
    report,
    values,
)


def inject_write_failure(monkeypatch, table_name: str) -> None:
    """Patch Warehouse.write to leave incomplete output for the given table and then raise."""
    original_write = Warehouse.write

    def failing_write(warehouse, layer, name, df, partition_by=()):
        original_write(
            warehouse,
            layer,
            name,
            df.limit(0) if name == table_name else df,
            partition_by,
        )
        if name == table_name:
            raise OSError("stopped")

    monkeypatch.setattr(Warehouse, "write", failing_write)


def test_restart_rebuilds_only_incomplete_corrupt_or_stale_tables(
    source, warehouse, monkeypatch
):
    build = ResumableBuild(warehouse, source([make_ad_row(), make_ad_row("tiktok")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, "agg_campaign")
        build.run()
    fact_files = list_data_files(warehouse.path("marts", FACT))

    assert build.run() == ["agg_campaign"]
    assert build.run() == []
    next(Path(warehouse.path("marts", "dim_date")).glob("*.parquet")).write_bytes(b"")
    assert build.run() == ["dim_date"]
    assert list_data_files(warehouse.path("marts", FACT)) == fact_files
    assert ("agg_campaign", 2, 2, 100.0) in values(build.report())

    source([make_ad_row(on=day(1))])
    assert build.run() == list(MARTS)


def test_register_does_not_replace_managed_table(spark, warehouse):
    warehouse.write("marts", "precious", spark.range(1))
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="managed"):
        warehouse.register("marts", ["precious"], "default")
    assert spark.table("default.precious").count() == 3


def test_dashboard_exports_only_validated_marts(spark, source, warehouse):
    files = [
        make_delivery(1, report(make_csv_line(spend=1)), name="march.csv"),
        make_delivery(2, report(make_csv_line(spend=20)), name="march.csv"),
        make_delivery(3, report(make_csv_line(clicks="x"))),
        make_delivery(4, report(make_csv_line()), platform="radio"),
    ]
    summary_df = files_to_dashboard(spark, source(deliveries=files), warehouse.root)
    assert values(summary_df, "platform", "fact_rows", "cpa") == [("google", 1, 2.0)]
    assert values(warehouse.read("audit", "files_left_out"), "file_id", "reason") == [
        (1, "superseded"),
        (3, "aborted"),
        (4, "unknown_platform"),
    ]
    export_paths = set(Path(warehouse.folder("exports")).glob("*/*.csv"))
    assert {path.parent.stem for path in export_paths} == set(MARTS)

    folder = source(
        deliveries=[make_delivery(5, report(make_csv_line(ad_group_id="g2", spend=-5)))]
    )
    assert values(files_to_dashboard(spark, folder, warehouse.root), "spend") == [15.0]
    assert set(Path(warehouse.folder("exports")).glob("*/*.csv")) == export_paths

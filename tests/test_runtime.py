"""Test shared storage, parallel actions and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from admart.catalog import JOBS
from admart.cli import build_parser, main
from admart.runtime import in_parallel, ensure_checkpoint_dir
from admart.sources.warehouse import Warehouse
from tests.data import make_ad_row, values


def test_default_warehouse_and_checkpoints_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Warehouse(spark).root.startswith(checkpoint_dir)
    assert Warehouse(spark).root != Warehouse(spark).root
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_interrupted_write_preserves_previous_note(warehouse, monkeypatch):
    def failing_write_json(path, content):
        Path(path).unlink()
        raise OSError("stopped")

    assert warehouse.read_note("progress") is None
    for step in range(3):
        warehouse.write_note("progress", {"step": step})
    monkeypatch.setattr(warehouse.files, "write_json", failing_write_json)
    with pytest.raises(OSError, match="stopped"):
        warehouse.write_note("progress", {"step": 3})
    assert warehouse.read_note("progress") == {"step": 2}


def test_parallel_actions_inherit_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly")
    try:
        properties = in_parallel(spark, sc.getLocalProperty, ["spark.job.description"])
    finally:
        sc.setJobDescription(None)
    assert properties == {"spark.job.description": "nightly"}


def test_cli_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_cli_options_use_job_parameter_types():
    parse = build_parser().parse_args
    assert (
        parse(["stream_drop_repeats", "in", "--files-per-batch", "2"]).files_per_batch
        == 2
    )
    assert parse(["budget_reallocation", "in", "--most", "1.25"]).most == 1.25
    assert parse(["build_marts", "in", "--warehouse-dir", "7"]).warehouse_dir == "7"


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_cli_writes_result_to_output_path(spark, source, tmp_path, capsys, file_format):
    output_path = str(tmp_path / "result")
    options = [
        "--attributes",
        "platform",
        "day_name",
        "--metrics",
        "cpa",
        "--output",
        output_path,
    ]
    assert (
        main(["kpi_rollup", source([make_ad_row()]), *options, "--format", file_format])
        == 0
    )
    output_df = spark.read.load(output_path, file_format, header=True, inferSchema=True)
    assert values(output_df) == [("google", "Mon", 5.0)]
    assert "Mon" in capsys.readouterr().out

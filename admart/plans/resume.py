"""A full build that can be interrupted at any point and resumed from checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from admart import __version__
from admart.plans.model import (
    DIMENSIONS,
    FACT,
    MARTS,
    MARTS_LAYER,
    ROLLUPS,
    compute_control_totals,
    derive_marts,
)
from admart.sources.tables import fingerprint_raw_feeds, read_ad_rows
from admart.sources.warehouse import Warehouse

PHASES = {"star": (FACT, *DIMENSIONS), "rollups": ROLLUPS}


class ResumableBuild:
    """Builds the marts that are not up to date for the current input and library version.

    After a mart's write commits, a checkpoint records its input fingerprint, run number and file
    state. A mart is complete only while its input and files match the checkpoint, so partially
    written, corrupted or stale marts are rebuilt.
    """

    def __init__(self, warehouse: Warehouse, source_dir: str):
        self._warehouse = warehouse
        self._source_dir = source_dir

    def run(
        self, should_stop: Callable[[str], bool] = lambda phase: False
    ) -> list[str]:
        """Build the pending marts and return their names.

        `should_stop` is called before each of the `PHASES` so the caller can stop the build
        gracefully, for example when its batch window ends.
        """
        warehouse = self._warehouse
        spark = self._warehouse.spark
        run_number = (warehouse.read_note("build") or {"runs": 0})["runs"] + 1
        warehouse.write_note("build", {"runs": run_number})
        fingerprint = f"{__version__}/{fingerprint_raw_feeds(spark, self._source_dir)}"
        ads_df = read_ad_rows(spark, self._source_dir)

        def write_and_checkpoint(name: str, mart_df: DataFrame) -> DataFrame:
            stored_df = warehouse.replace(MARTS_LAYER, name, mart_df)
            metadata = {
                "input": fingerprint,
                "run": run_number,
                "schema": mart_df.schema.jsonValue(),
            }
            warehouse.write_note(
                f"build.{name}", {**metadata, "files": self._file_state(name)}
            )
            return stored_df

        built: list[str] = []
        for phase, names in PHASES.items():
            if should_stop(phase):
                break
            pending = [
                name for name in names if not self._is_finished(name, fingerprint)
            ]
            built += derive_marts(ads_df, write_and_checkpoint, pending)
        return built

    def report(self) -> DataFrame:
        """Return the run number, row count and spend for each mart of a completed build."""
        checkpoints = {
            name: self._warehouse.read_note(f"build.{name}") for name in MARTS
        }
        marts = {
            name: self._warehouse.read(
                MARTS_LAYER, name, StructType.fromJson(checkpoint["schema"])
            )
            for name, checkpoint in checkpoints.items()
        }
        run_exprs = [
            when(col("relation") == name, checkpoint["run"])
            for name, checkpoint in checkpoints.items()
        ]
        return compute_control_totals(marts).select(
            col("relation").alias("mart"),
            coalesce(*run_exprs).alias("built_in_run"),
            "row_count",
            "spend",
        )

    def _is_finished(self, name: str, fingerprint: str) -> bool:
        checkpoint = self._warehouse.read_note(f"build.{name}")
        if checkpoint is None or checkpoint["input"] != fingerprint:
            return False
        return checkpoint["files"] == self._file_state(name)

    def _file_state(self, name: str) -> dict | None:
        files = self._warehouse.files
        path = self._warehouse.path(MARTS_LAYER, name)
        if not files.exists(path):
            return None
        marker = f"{path}/_SUCCESS"
        committed_at = files.modified_at(marker) if files.exists(marker) else None
        return {"bytes": files.size(path), "committed_at": committed_at}


def resume_stopped_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the star schema, stop before the rollups, then resume and skip the completed marts.

    The second run relies only on state persisted in the warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    ResumableBuild(warehouse, source_dir).run(
        should_stop=lambda phase: phase == "rollups"
    )
    resumed_build = ResumableBuild(warehouse, source_dir)
    resumed_build.run()
    return resumed_build.report()

"""Tests for incremental table updates, crash recovery and idempotent batch replay."""

from datetime import date

import pytest

from admart.runtime import create_local_dataframe
from admart.sources import dated_tables
from admart.sources.dated_tables import BatchLog, UpdatableTable
from admart.sources.files import HadoopFileSystem
from tests.data import list_data_files, values

SCHEMA = "ad_date date, label string"
MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(spark, records, SCHEMA)


@pytest.fixture
def table(warehouse, rows):
    test_table = UpdatableTable(warehouse, "live", "things", SCHEMA)
    assert test_table.read().isEmpty()
    test_table.replace(rows((MARCH, "a"), (APRIL, "b"), (MAY, "c")))
    return test_table


def test_rewrite_replaces_or_clears_only_target_partitions(table, rows, warehouse):
    may_files_before = list_data_files(f"{table.path}/period={MAY}")
    table.rewrite(
        [MARCH, APRIL], table.read([MARCH]).union(rows((None, "d"))), batch_id=7
    )
    assert values(table.read(), "label") == ["a", "c", "d"]
    assert values(warehouse.read("live", "things"), "label") == ["a", "c", "d"]
    assert values(table.read([None]), "label") == ["d"]
    assert list_data_files(f"{table.path}/period={MAY}") == may_files_before
    assert table.recover() == 7
    assert not list_data_files(warehouse.folder("work"))


@pytest.mark.parametrize(
    "owner, step", [(dated_tables, "in_parallel"), (HadoopFileSystem, "move")]
)
def test_recover_completes_rewrite_interrupted_during_commit(
    table, rows, warehouse, monkeypatch, owner, step
):
    """Inject a failure after the old partitions are cleared or the first new file is moved in."""
    original_step = getattr(owner, step)

    def fail_after_step(*args):
        original_step(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(owner, step, fail_after_step)
        periods = [MARCH, APRIL]
        table.rewrite(
            periods, table.read(periods).union(rows((MARCH, "d"))), batch_id=1
        )

    reopened_table = UpdatableTable(warehouse, "live", "things", SCHEMA)
    with pytest.raises(RuntimeError, match="recover"):
        reopened_table.rewrite([MARCH], reopened_table.read([MARCH]), batch_id=2)
    assert reopened_table.recover() == 1
    assert values(reopened_table.read(), "label") == ["a", "b", "c", "d"]


def test_rewrite_failure_before_commit_leaves_table_unchanged(table, rows):
    failing_df = rows((MARCH, "x")).selectExpr(
        "ad_date", "raise_error('stopped') AS label"
    )
    with pytest.raises(Exception, match="stopped"):
        table.rewrite([MARCH], failing_df, batch_id=1)
    assert table.recover() is None
    assert values(table.read(), "label") == ["a", "b", "c"]


def test_batch_replay_is_idempotent(warehouse, rows):
    log = BatchLog(warehouse, "live", "log", SCHEMA)
    log.append_unseen(rows((MARCH, "a"), (MARCH, "a"), (None, "n")), ["label"], 0)
    for _ in range(2):
        appended = log.append_unseen(
            rows((MARCH, "a"), (APRIL, "b"), (None, "n")), ["label"], 1
        )
    assert values(appended.rows, "label") == ["b"]
    assert values(log.read(), "label") == ["a", "b", "n"]
    assert appended.periods == [APRIL]

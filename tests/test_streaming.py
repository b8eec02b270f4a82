"""Streams across several batches, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from admart.streaming import jobs
from admart.streaming.campaigns import Flights, SpendAlerts
from admart.streaming.daily import PlatformDays, QualityMonitor
from admart.streaming.ingest import DistinctRows, ReportFiles
from admart.streaming.revisions import LatestRevisions
from tests import awkward
from tests.compare import assert_matches_sql
from tests.data import (
    make_ad_row,
    list_data_files,
    day,
    make_delivery,
    make_csv_line,
    report,
    values,
)

TABLES = {
    jobs.stream_report_files: ReportFiles,
    jobs.stream_drop_repeats: DistinctRows,
    jobs.stream_platform_days: PlatformDays,
    jobs.stream_quality_monitor: QualityMonitor,
    jobs.stream_latest_revisions: LatestRevisions,
    jobs.stream_campaign_flights: Flights,
    jobs.stream_spend_alerts: SpendAlerts,
}


@pytest.mark.parametrize("job", TABLES, ids=lambda job: job.__name__)
def test_late_rows_and_a_replayed_batch_change_nothing(
    spark, source, warehouse, monkeypatch, job
):
    rows = awkward.rows()
    tables = rows, awkward.generate_revisions(rows), awkward.deliveries()
    for part in range(3):
        folder = source(*[table[part::3] for table in tables])
    apply, applied = TABLES[job].apply, []

    def stop_before_the_second_commit(table, batch, batch_id):
        apply(table, batch, batch_id)
        applied.append(batch_id)
        if applied == [0, 1]:
            raise OSError("stopped")

    monkeypatch.setattr(TABLES[job], "apply", stop_before_the_second_commit)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, folder, warehouse.root, files_per_batch=1)
    result = job(spark, folder, warehouse.root, files_per_batch=1)

    assert applied == [0, 1, 1, 2]
    assert_matches_sql(result, job, folder)
    if job is jobs.stream_quality_monitor:
        assert warehouse.read("live", "quarantine").count() == sum(
            values(result, "faulty_rows")
        )


def test_a_late_row_joins_two_flights_and_leaves_older_ones_alone(
    spark, source, warehouse
):
    def flights_after(*days):
        folder = source([make_ad_row(on=it) for it in days])
        flights = jobs.stream_campaign_flights(spark, folder, warehouse.root)
        return values(
            flights.selectExpr("string(flight_start)", "active_days", "spend")
        )

    assert len(flights_after("2024-01-10", "2024-03-30", "2024-04-05")) == 3
    january = f"{warehouse.path('live', 'flights')}/period=2024-01-01"
    files = list_data_files(january)
    joined = flights_after("2024-04-02", "2024-04-05")
    assert joined == [("2024-01-10", 1, 50), ("2024-03-30", 3, 200)]
    assert list_data_files(january) == files


def test_an_alert_is_raised_moved_and_withdrawn(spark, source, warehouse):
    def alerts_after(row):
        alerts = jobs.stream_spend_alerts(spark, source([row]), warehouse.root)
        return values(alerts, "threshold", "reached_on", "month_to_date")

    assert alerts_after(make_ad_row(on=day(5), spend=1000)) == [(1000, day(5), 1000)]
    assert alerts_after(make_ad_row(on=day(2), spend=1500)) == [(1000, day(2), 1500)]
    assert alerts_after(make_ad_row(on=day(9), spend=0)) == [(1000, day(2), 1500)]
    assert alerts_after(make_ad_row(on=day(1), spend=-1501)) == []
    assert values(SpendAlerts(warehouse).changes(), "change", "reached_on") == [
        ("corrected", day(2)),
        ("raised", day(5)),
        ("withdrawn", None),
    ]


def test_every_delivery_enters_the_ledger(spark, source, warehouse):
    content = report(make_csv_line())
    first = [
        make_delivery(1, content, name="a.csv"),
        make_delivery(2, report(make_csv_line(clicks="x"))),
    ]
    jobs.stream_report_files(spark, source(deliveries=first), warehouse.root)
    later = [
        make_delivery(3, content, name="a.csv"),
        make_delivery(4, content + "\n", name="a.csv"),
        make_delivery(5, content, platform="radio"),
    ]
    totals = jobs.stream_report_files(spark, source(deliveries=later), warehouse.root)
    assert values(totals, "row_count") == [2]
    assert dict(values(ReportFiles(warehouse).ledger(), "file_id", "status")) == {
        1: "loaded",
        2: "aborted",
        3: "repeated",
        4: "loaded",
        5: "unknown_platform",
    }


def test_loose_files_are_picked_up_as_they_arrive(spark, tmp_path, warehouse):
    inbox = Path(tmp_path, "inbox", "google")
    inbox.mkdir(parents=True)
    for count in (1, 2):
        (inbox / f"{count}.csv").write_text(report(make_csv_line()), encoding="utf-8")
        totals = jobs.stream_report_files(spark, str(inbox.parent), warehouse.root)
        assert values(totals, "row_count") == [count]

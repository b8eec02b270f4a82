"""Test CSV parsing, loading and export. All malformed lines here are synthetic test data."""

import csv
import gzip
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from admart.feeds import PLATFORMS
from admart.plans.marts import build_marts
from admart.quality.jobs import header_drift_report, redelivery_changes
from admart.runtime import create_local_dataframe
from admart.sources.csv_dialect import parse_value, split_fields, split_values
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows
from tests.data import make_delivery, make_csv_header, report, values

FIELDS = st.text(alphabet='a ,"\\é🎉\t#', max_size=6)


def evaluate(spark, column, texts) -> list:
    df = create_local_dataframe(spark, enumerate(texts), "place int, text string")
    return [value for _, value in sorted(df.select("place", column).collect())]


def format_csv_row(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(FIELDS, min_size=1, max_size=5), min_size=20, max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    lines = [format_csv_row(fields, quoting) for fields in records]
    assert evaluate(spark, split_fields("text"), lines) == records


def test_split_values_handles_malformed_quoting_and_null_tokens(spark):
    lines = ['a,"open', '"a""', '"a"b,c', '5" nail,x', ',"",NULL,"null",Null, ']
    expected = [
        None,
        None,
        None,
        ['5" nail', "x"],
        [None, None, None, None, "Null", " "],
    ]
    assert evaluate(spark, split_values("text"), lines) == expected


def test_large_fields_and_lines_are_not_truncated(spark):
    fields = ['x",' * 200_000, *["y"] * 50_000]
    assert evaluate(
        spark, split_fields("text"), [format_csv_row(fields, csv.QUOTE_ALL)]
    ) == [fields]


@pytest.mark.parametrize(
    "kind, good, bad",
    [
        (
            "date",
            ["2024-02-29"],
            ["2023-02-29", "2024-2-3", "2024", "2024-02-03T1", "0000-01-01"],
        ),
        (
            "bigint",
            ["007", "-9223372036854775808"],
            ["1.0", " 1", "1e3", "9223372036854775808"],
        ),
        (
            "decimal(18,4)",
            ["-.5", "3", "99999999999999.9999"],
            ["1,200", "$1", "1" + "0" * 14],
        ),
        ("double", ["0.25", "3."], ["NaN", "1d", "12%", "."]),
    ],
)
def test_parse_value_enforces_strict_formats(spark, kind, good, bad):
    is_valid = evaluate(spark, parse_value("text", kind).isNotNull(), good + bad)
    assert is_valid == [True] * len(good) + [False] * len(bad)


@pytest.mark.parametrize("job", [header_drift_report])
def test_csv_files_and_delivery_table_produce_same_results(
    spark, source, tmp_path, job
):
    files = [file for file in awkward.deliveries() if file["platform"] in PLATFORMS]
    for file in files:
        path = tmp_path / "inbox" / file["platform"] / f"{file['file_id']}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
    folders = str(tmp_path / "inbox"), source(deliveries=files)
    assert_same_rows(*(job(spark, folder).drop("file_id") for folder in folders))


def test_header_drift_reports_missing_extra_and_reordered_columns(spark, source):
    column_names = make_csv_header().split(",")
    headers = [
        "\ufeff" + ",".join(f'"{name.upper()}"' for name in column_names) + "\r\n",
        ",".join([*column_names[1:], "date"]),
        ",".join([*column_names[:-2], "zone", " ctr"]),
    ]
    folder = source(
        deliveries=[
            make_delivery(file_id, header) for file_id, header in enumerate(headers)
        ]
    )
    assert values(header_drift_report(spark, folder)) == [
        (1, "google", "", "", True),
        (2, "google", "quality_score,search_impression_share", "zone, ctr", False),
    ]


def test_redelivery_is_compared_with_previous_version(spark, source):
    versions = [
        ("a", "b", "b"),
        ("b", "a", "b"),
        ("a", "b", "c"),
        ("a",),
        ("a", "a"),
        (),
    ]
    files = [
        make_delivery(file_id, report(*lines), name="x")
        for file_id, lines in enumerate(versions)
    ]
    changes_df = redelivery_changes(spark, source(deliveries=files))
    assert values(changes_df.drop("platform", "file_name")) == [
        (1, 0, 0, 0, "unchanged"),
        (2, 1, 1, 1, "corrected"),
        (3, 2, 0, 2, "cut_short"),
        (4, 3, 1, 0, "extended"),
        (5, 4, 0, 2, "cut_short"),
    ]


def test_distinguishes_truncation_from_correction_and_header_change(spark, source):
    full_report = report("a", "b,0.75")
    cases = [
        (full_report, full_report[:-2], "cut_short"),
        (full_report, full_report[:20], "cut_short"),
        (full_report, "", "cut_short"),
        (full_report[:-2], full_report, "extended"),
        (report("a", "b", "b"), report("a", "b"), "corrected"),
        (report("a", "b", "c"), report("a", "c"), "corrected"),
        (
            full_report,
            full_report.replace("impressions,clicks", "clicks,impressions"),
            "header_changed",
        ),
        (
            full_report,
            "\ufeff" + full_report.replace("date", "DATE").replace("\n", "\r\n"),
            "unchanged",
        ),
    ]
    files = [
        make_delivery(2 * case_index + version, case[version], name=str(case_index))
        for case_index, case in enumerate(cases)
        for version in (0, 1)
    ]
    folder = source(deliveries=files)
    changes_df = redelivery_changes(spark, folder)
    assert [change for _, change in values(changes_df, "file_id", "change")] == [
        case[2] for case in cases
    ]
    assert_matches_sql(changes_df, redelivery_changes, folder)

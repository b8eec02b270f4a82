"""Test each data quality check type with injected errors, since clean data alone cannot verify detection."""

from collections import Counter

import pytest

from admart.feeds import GOOGLE
from admart.operators.conform import ad_rows
from admart.plans.marts import build_marts
from admart.quality import checks, suite
from admart.quality.jobs import dq_lookalike_ids, quarantine_bad_rows
from tests.data import make_ad_row, day, values

NAN = float("nan")


class AtMostOneRow(checks.Check):
    check_type = "single_row"

    def offenders(self, relations):
        return relations[self.relation].offset(1)


def test_suite_has_111_unique_checks():
    assert (
        len(
            {
                (check.relation, check.check_type, check.subject)
                for check in suite.ALL_CHECKS
            }
        )
        == 111
    )
    assert Counter(check.check_type for check in suite.ALL_CHECKS) == {
        "not_null": 47,
        "unique": 7,
        "unique_grain": 6,
        "accepted_values": 9,
        "range": 30,
        "relationship": 4,
        "funnel": 8,
    }


def test_quarantine_reports_first_failure_reason_and_reconciles_row_counts(
    spark, source, warehouse
):
    rows = [
        *[make_ad_row()] * 3,
        make_ad_row(group="both", clicks=None, spend=-1),
        make_ad_row(group="score", quality_score=11, avg_cpc=0.25),
        make_ad_row(group="reported", ctr=NAN),
        make_ad_row(campaign="a-b", group="c"),
        make_ad_row(campaign="a", group="b-c", conversions=101),
        make_ad_row("tiktok", video_views=None, video_watch_25=1001),
    ]
    quarantined_df = quarantine_bad_rows(spark, source(rows), warehouse.root)
    assert values(quarantined_df, "ad_group_id", "reason") == [
        ("b-c", "funnel"),
        ("both", "missing"),
        ("c", "conflict"),
        ("g1", "funnel"),
        ("score", "range"),
    ]
    assert values(warehouse.read("accepted", GOOGLE.raw_table), "ad_group_id") == [
        "g1",
        "reported",
    ]
    assert 0.25 in values(warehouse.read("quarantine", GOOGLE.raw_table), "avg_cpc")
    assert ("google", 8, 2, 4, 2) in values(warehouse.read("quarantine", "balance"))


def test_lookalike_ids_match_only_within_platform(spark, source):
    rows = [
        make_ad_row(campaign=campaign_id)
        for campaign_id in ("c70", "C70 ", "00c70", "c7")
    ]
    lookalikes_df = dq_lookalike_ids(
        spark, source([*rows, make_ad_row("tiktok", campaign="C7")])
    )
    assert values(lookalikes_df, "campaign_id", "spellings") == [
        ("00c70", 3),
        ("C70 ", 3),
        ("c70", 3),
    ]

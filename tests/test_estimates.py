"""Test approximate aggregates and profiling metrics against exact results."""

import pytest

from admart.analytics.jobs import approx_active_ad_groups, approx_cost_quantiles
from admart.quality.jobs import approx_feed_profile, metric_availability
from tests.compare import connect, run_sql
from tests.data import values


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_ad_group_counts_are_within_five_percent(spark, folder):
    exact_counts = run_sql(
        folder,
        """
        SELECT DISTINCT platform, ad_date, count(*) OVER (PARTITION BY platform, ad_date),
               count(DISTINCT ids) OVER (days RANGE INTERVAL 6 DAYS PRECEDING),
               count(DISTINCT ids) OVER (days RANGE INTERVAL 27 DAYS PRECEDING)
        FROM (SELECT *, [campaign_id, ad_group_id] AS ids FROM ad_rows)
        WHERE ad_date IS NOT NULL AND campaign_id || ad_group_id IS NOT NULL AND spend > 0
        WINDOW days AS (PARTITION BY platform ORDER BY ad_date) ORDER BY ALL
        """,
    ).fetchall()
    expected = [
        (*row[:3], approx_count(row[3]), approx_count(row[4])) for row in exact_counts
    ]
    assert values(approx_active_ad_groups(spark, folder)) == expected


def test_cost_quantile_rank_error_is_within_half_a_percent(spark, folder):
    costs = run_sql(
        folder,
        """
        SELECT platform, date_trunc('month', ad_date)::DATE, metric, list(price)
        FROM (SELECT * FROM fact_rows WHERE ad_date IS NOT NULL AND spend > 0)
        UNPIVOT (price FOR metric IN (cpc, cpm, cpa))
        WHERE price > 0 GROUP BY ALL ORDER BY ALL
        """,
    ).fetchall()
    actual = values(approx_cost_quantiles(spark, folder))
    assert [row[:4] for row in actual] == [(*row[:3], len(row[3])) for row in costs]
    for row, (*_, prices) in zip(actual, costs):
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            assert sum(price < estimate for price in prices) <= (
                quantile + 0.005
            ) * len(prices)
            assert sum(price <= estimate for price in prices) >= (
                quantile - 0.005
            ) * len(prices)


def test_feed_profile_covers_every_column(spark, folder):
    connection = connect(folder)
    profile = values(approx_feed_profile(spark, folder))
    assert len(profile) == 44
    for table, column, *actual in profile:
        data_type = str(connection.sql(f"SELECT {column} FROM {table}").types[0])
        numeric_expr = (
            "NULL"
            if data_type in ("VARCHAR", "DATE")
            else f"if(isnan({column}), NULL, {column})"
        )
        length_expr = f"length({column})" if data_type == "VARCHAR" else "NULL"
        row_count, null_count, distinct_count, *extremes = connection.sql(
            f"""SELECT count(*), count(*) - count({column}), count(DISTINCT {column}),
                       min({numeric_expr})::DOUBLE, max({numeric_expr})::DOUBLE, max({length_expr}) FROM {table}"""
        ).fetchall()[0]
        assert actual == [
            row_count,
            null_count,
            approx_count(distinct_count),
            *extremes,
        ], column


def test_availability_counts_non_null_values_for_all_36_metrics(spark, folder):
    expected = run_sql(
        folder,
        """
        SELECT metric, platform, count(*), count(metric_value), count(metric_value) > 0
        FROM metric_values GROUP BY ALL ORDER BY ALL
        """,
    ).fetchall()
    availability_df = metric_availability(spark, folder)
    assert len(expected) == 3 * 36
    assert values(availability_df.drop("formula", "additive")) == expected
    row_by_metric = {row.metric: row for row in availability_df.collect()}
    assert sum(row.additive for row in row_by_metric.values()) == 14
    assert row_by_metric["cpm"].formula.endswith("1000 * spend / impressions")

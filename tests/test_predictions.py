"""Test the predictive models for holdout accuracy and data leakage."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat_ws, md5, when

from admart.modelling import conversions, forecast, jobs, objectives
from admart.sources.tables import read_ad_rows
from tests.compare import assert_same_rows, run_sql
from tests.data import make_ad_row, day, make_ad_df, values


def read_model_score(warehouse, model_name):
    return warehouse.read("models", f"{model_name}_score").first()


def mean_absolute_error(rows) -> float:
    """Return the MAE of rows ending in (label, prediction), skipping null labels."""
    errors = [
        abs(prediction - label) for *_, label, prediction in rows if label is not None
    ]
    return sum(errors) / len(errors)


def test_predicted_conversions_outperform_platform_rate_baseline(
    spark, medium_dir, warehouse
):
    expected = run_sql(
        medium_dir,
        """
        SELECT * EXCLUDE (trains),
               n * sum(k) FILTER (trains) OVER feed / sum(n) FILTER (trains) OVER feed AS baseline
        FROM (SELECT platform, ad_date, campaign_id, ad_group_id, sum(clicks) AS n,
                     sum(conversions) AS k, ad_date < max(ad_date) OVER () - 27 AS trains
              FROM ad_rows
              WHERE ad_date IS NOT NULL AND campaign_id || ad_group_id IS NOT NULL
                AND conversions BETWEEN 0 AND clicks
              GROUP BY platform, ad_date, campaign_id, ad_group_id)
        WINDOW feed AS (PARTITION BY platform) QUALIFY NOT trains ORDER BY ALL
        """,
    ).fetchall()
    actual = values(jobs.predict_conversions(spark, medium_dir, warehouse.root))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(0 <= prediction <= clicks for *_, clicks, _, prediction in actual)

    model_mae = mean_absolute_error(actual)
    baseline_mae = mean_absolute_error(expected)
    assert model_mae <= 0.9 * baseline_mae
    score = read_model_score(warehouse, "predicted_conversions")
    assert (score.model, score.baseline) == pytest.approx((model_mae, baseline_mae))


def test_holdout_conversions_do_not_leak_into_predictions(spark):
    def predict(holdout_label):
        train_rows = [
            make_ad_row(on=day(offset), conversions=100) for offset in range(20)
        ]
        holdout_rows = [
            make_ad_row(platform, day(47), conversions=holdout_label)
            for platform in ("google", "tiktok")
        ]
        return conversions.predict_held_out(
            make_ad_df(spark, train_rows + holdout_rows)
        ).drop("conversions")

    predictions_df = predict(0)
    assert_same_rows(predictions_df, predict(99))
    assert values(predictions_df, "predicted_conversions") == pytest.approx([100, 100])


def test_forecast_outperforms_trailing_mean_baseline(spark, large_dir, warehouse):
    expected = run_sql(
        large_dir,
        """
        WITH days AS (
            SELECT platform, campaign_id, ad_date, sum(spend)::DOUBLE AS paid,
                   max(ad_date) OVER () - 7 AS cutoff
            FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND spend IS NOT NULL
            GROUP BY platform, campaign_id, ad_date),
        running AS (
            SELECT platform, campaign_id, cutoff + unnest([1, 2, 3, 4, 5, 6, 7]) AS ad_date,
                   avg(paid) AS baseline
            FROM days WHERE cutoff - ad_date BETWEEN 0 AND 27
            GROUP BY platform, campaign_id, cutoff HAVING max(days.ad_date) = cutoff)
        SELECT platform, campaign_id, ad_date, paid, baseline
        FROM running LEFT JOIN days USING (platform, campaign_id, ad_date) ORDER BY ALL
        """,
    ).fetchall()
    actual = values(jobs.forecast_campaign_spend(spark, large_dir, warehouse.root))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(0 <= row[-1] < float("inf") for row in actual)

    model_mae = mean_absolute_error(actual)
    baseline_mae = mean_absolute_error(expected)
    assert model_mae < baseline_mae
    score = read_model_score(warehouse, "spend_forecast")
    assert (score.model, score.baseline) == pytest.approx((model_mae, baseline_mae))


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def daily_spend(offset):
        return 10_000 if offset > 27 or offset == 10 else 80 if offset % 7 > 4 else 100

    rows = [
        make_ad_row(on=day(offset), spend=daily_spend(offset)) for offset in range(35)
    ]
    rows += [make_ad_row("tiktok", day(27), spend=-5), make_ad_row("facebook", day(26))]
    actual = values(
        forecast.backtest(make_ad_df(spark, rows)),
        "platform",
        "ad_date",
        "forecast_spend",
    )
    dates = [day(27) + timedelta(days=step + 1) for step in range(7)]
    assert [row[:2] for row in actual] == [
        (platform, ad_date) for platform in ("google", "tiktok") for ad_date in dates
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [100] * 5 + [80] * 2 + [0] * 7, rel=0.15
    )


def test_inferred_objectives_outperform_majority_class_baseline(
    spark, large_dir, warehouse
):
    actual_df = jobs.infer_campaign_objective(spark, large_dir, warehouse.root)
    expected = run_sql(
        large_dir,
        """
        SELECT platform, campaign_id, campaign_objective,
               CASE WHEN campaign_objective = 'Other' THEN 'unlabelled'
                    WHEN md5(platform || '-' || campaign_id) < '3' THEN 'test' ELSE 'train' END
        FROM campaigns WHERE campaign_id IS NOT NULL ORDER BY ALL
        """,
    ).fetchall()
    assert values(actual_df.drop("predicted_objective", "confidence")) == expected

    predictions = actual_df.toPandas()
    train_set, test_set = (
        predictions[predictions.data_role == role] for role in ("train", "test")
    )
    model_accuracy = (test_set.predicted_objective == test_set.rule_objective).mean()
    baseline_accuracy = (
        test_set.rule_objective == train_set.rule_objective.mode()[0]
    ).mean()
    assert model_accuracy >= baseline_accuracy + 0.2
    assert predictions.confidence.between(0, 1).all()
    assert set(predictions.predicted_objective) <= set(train_set.rule_objective)
    score = read_model_score(warehouse, "inferred_objectives")
    assert (score.model, score.baseline) == pytest.approx(
        (model_accuracy, baseline_accuracy)
    )


def test_holdout_campaign_names_do_not_leak_into_predictions(spark, small_dir):
    ads_df = read_ad_rows(spark, small_dir)
    is_holdout = md5(concat_ws("-", "platform", "campaign_id")) < "3"
    new_name = when(is_holdout, "Brand").otherwise(col("campaign_name"))
    columns = ("platform", "campaign_id", "predicted_objective")
    actual_df = objectives.infer_objectives(
        ads_df.withColumn("campaign_name", new_name)
    )
    assert values(actual_df, *columns) == values(
        objectives.infer_objectives(ads_df), *columns
    )


@pytest.mark.parametrize("name, expected", [("Spring", None), ("Brand", "Awareness")])
def test_infer_objectives_handles_insufficient_labels(spark, name, expected):
    rows = [make_ad_row(campaign=str(i), name=name) for i in range(8)] + [make_ad_row()]
    inferred_df = objectives.infer_objectives(make_ad_df(spark, rows))
    assert set(values(inferred_df, "predicted_objective")) == {expected}

"""Jobs that fit the models to the raw feeds in `source_dir`.

Predictive jobs write their results, along with model and baseline test metrics, to the `models`
layer of `warehouse_dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from admart.modelling import (
    budgets,
    conversions,
    forecast,
    media_mix,
    objectives,
    prices,
    profiles,
    significance,
    smoothing,
)
from admart.modelling.evaluation import (
    MODELS_LAYER,
    absolute_errors,
    accuracies,
    report,
)
from admart.sources.tables import read_ad_rows, read_market_tables
from admart.sources.warehouse import Warehouse


def ad_group_significance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test whether each ad group converts better or worse than the rest of its campaign."""
    return significance.run_ad_group_z_tests(read_ad_rows(spark, source_dir))


def cpa_confidence_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a 90% confidence interval for each platform's monthly cost per conversion."""
    return significance.bootstrap_cpa_intervals(read_ad_rows(spark, source_dir))


def smoothed_conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each ad group's conversion rate, smoothed to reduce noise at low click counts."""
    return smoothing.compute_smoothed_rates(read_ad_rows(spark, source_dir))


def spend_response_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit each campaign's spend response curve to estimate the marginal return on spend."""
    return budgets.fit_response_curves(read_ad_rows(spark, source_dir))


def budget_reallocation(
    spark: SparkSession, source_dir: str, least: float = 0.5, most: float = 1.5
) -> DataFrame:
    """Reallocate the total budget, giving each campaign `least` to `most` times its current one."""
    return budgets.reallocate_budget(read_ad_rows(spark, source_dir), least, most)


def market_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a monthly impression price index, adjusted for changes in campaign mix."""
    return prices.price_index(read_ad_rows(spark, source_dir))


def segment_ad_groups(
    spark: SparkSession, source_dir: str, segments: int = 6
) -> DataFrame:
    """Cluster ad groups into performance profiles by CTR, CPM and CVR."""
    return profiles.segment(read_ad_rows(spark, source_dir), segments)


def predict_conversions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a model of daily conversions per ad group and score the latest four weeks."""
    warehouse = Warehouse(spark, warehouse_dir)
    table_name = "predicted_conversions"
    predictions_df = conversions.predict_held_out(read_ad_rows(spark, source_dir))
    predictions_df = warehouse.replace(MODELS_LAYER, table_name, predictions_df)
    metrics = absolute_errors(
        predictions_df, "conversions", "predicted_conversions", "baseline_conversions"
    )
    report(warehouse, table_name, metrics)
    return predictions_df.drop("baseline_conversions")


def forecast_campaign_spend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backtest each active campaign's daily spend forecast on the latest week."""
    warehouse = Warehouse(spark, warehouse_dir)
    table_name = "spend_forecast"
    backtest_df = forecast.backtest(read_ad_rows(spark, source_dir))
    backtest_df = warehouse.replace(MODELS_LAYER, table_name, backtest_df)
    metrics = absolute_errors(
        backtest_df, "actual_spend", "forecast_spend", "baseline_spend"
    )
    report(warehouse, table_name, metrics)
    return backtest_df.drop("baseline_spend")


def infer_campaign_objective(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict an objective for campaigns that the keyword rules classify as Other."""
    warehouse = Warehouse(spark, warehouse_dir)
    table_name = "inferred_objectives"
    predictions_df = objectives.infer_objectives(read_ad_rows(spark, source_dir))
    predictions_df = warehouse.replace(MODELS_LAYER, table_name, predictions_df)
    test_df = predictions_df.filter(col("data_role") == objectives.TEST)
    metrics = accuracies(
        test_df, "rule_objective", "predicted_objective", "baseline_objective"
    )
    report(warehouse, table_name, metrics)
    return predictions_df.drop("baseline_objective")


def media_mix_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate incremental conversions and CPA for each platform and objective.

    Reads the `ad_group_markets` and `market_conversions` tables. If they are missing, falls back to
    treating the account as a single market with platform-reported conversions.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table_name = "media_mix"
    ads_df = read_ad_rows(spark, source_dir)
    market_tables = read_market_tables(
        spark, source_dir
    ) or media_mix.build_single_market_tables(ads_df)
    result = media_mix.fit_media_mix(ads_df, *market_tables)
    metrics = absolute_errors(result.backtest, "conversions", "modelled", "season_only")
    report(warehouse, table_name, metrics)
    return warehouse.replace(MODELS_LAYER, table_name, result.effects.coalesce(1))

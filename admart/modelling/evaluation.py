"""Evaluation metrics that compare each predictive model against a simple baseline."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, equal_null, lit

from admart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MODELS_LAYER = "models"


def absolute_errors(
    predictions: DataFrame, label_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    """Compute the mean absolute error of the model and baseline over rows with a non-null label."""
    errors = (
        F.abs(col(name) - col(label_col)) for name in (prediction_col, baseline_col)
    )
    return _score(predictions, "mean_absolute_error", *errors)


def accuracies(
    predictions: DataFrame, label_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    """Compute the accuracy of the model and baseline."""
    matches = (
        equal_null(name, label_col).cast("double")
        for name in (prediction_col, baseline_col)
    )
    return _score(predictions, "accuracy", *matches)


def _score(
    predictions: DataFrame, metric: str, model_score: Column, baseline_score: Column
) -> DataFrame:
    return predictions.agg(
        lit(metric).alias("metric"),
        count(model_score).alias("test_rows"),
        avg(model_score).alias("model"),
        avg(baseline_score).alias("baseline"),
    )


def report(warehouse: Warehouse, model_name: str, metrics_df: DataFrame) -> None:
    """Write the metrics to `models/<model_name>_score` and log them."""
    stored_df = warehouse.replace(MODELS_LAYER, f"{model_name}_score", metrics_df)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", model_name, stored_df.first().asDict())

"""Infer objectives for campaigns not classified by name, using labelled campaigns' performance."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log,
    substring,
    when,
)

from admart.feeds import CAMPAIGN_KEYS, PLATFORMS
from admart.functions.columns import all_not_null
from admart.functions.keys import campaign_key
from admart.functions.metrics import RATIOS, get_required_measures
from admart.functions.names import UNCLASSIFIED
from admart.operators.summaries import summarise_campaigns
from admart.runtime import materialize

FEATURE_RATIOS = ("ctr", "cpm", "cvr", "vtr", "social_engagement_rate")

# A labelled campaign is held out for testing if its key starts with one of these digits.
TEST_DIGITS = ("0", "1", "2")

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def infer_objectives(df: DataFrame) -> DataFrame:
    """Predict each campaign's objective using multinomial logistic regression.

    Features are limited to the platform and performance ratios; names and IDs are excluded.
    `baseline_objective` is a naive baseline: the most frequent objective in the training set.
    """
    data_role = (
        when(col("campaign_objective") == UNCLASSIFIED, UNLABELLED)
        .when(substring(campaign_key(), 1, 1).isin(*TEST_DIGITS), TEST)
        .otherwise(TRAIN)
    )
    campaigns_df = materialize(
        summarise_campaigns(
            df.filter(all_not_null("campaign_id")),
            get_required_measures(FEATURE_RATIOS),
        ).select(
            *CAMPAIGN_KEYS,
            col("campaign_objective").alias("rule_objective"),
            data_role.alias("data_role"),
            _build_features().alias("features"),
        )
    )
    train_df = campaigns_df.filter(col("data_role") == TRAIN)
    label_counts = dict(train_df.groupBy("rule_objective").count().collect())
    labels = sorted(label_counts, key=lambda label: (-label_counts[label], label))
    majority_label = lit(labels[0] if labels else None).cast("string")

    prediction = majority_label
    confidence = lit(1.0 if labels else 0.0)
    if len(labels) > 1:
        label = array_position(lit(labels), col("rule_objective")) - 1.0
        estimator = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=50)
        campaigns_df = estimator.fit(train_df.withColumn("label", label)).transform(
            campaigns_df
        )
        prediction = get(lit(labels), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))

    return campaigns_df.select(
        *CAMPAIGN_KEYS,
        "rule_objective",
        "data_role",
        prediction.alias("predicted_objective"),
        confidence.alias("confidence"),
        majority_label.alias("baseline_objective"),
    )


def _build_features() -> Column:
    """Build a feature vector of the one-hot platform, non-zero indicators and log ratios.

    On a log scale, a platform's price level becomes an additive offset.
    """

    def smoothed_log(measure: str) -> Column:
        return log(greatest(col(measure).cast("double"), lit(0.0)) + 0.5)

    features = [(col("platform") == platform).cast("double") for platform in PLATFORMS]
    for ratio in (RATIOS[name] for name in FEATURE_RATIOS):
        is_positive = coalesce(col(ratio.numerator) > 0, lit(False))
        log_ratio = smoothed_log(ratio.numerator) - smoothed_log(ratio.denominator)
        features += [
            is_positive.cast("double"),
            when(is_positive, log_ratio).otherwise(0.0),
        ]
    return array_to_vector(array(*features))

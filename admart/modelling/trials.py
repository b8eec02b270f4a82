"""Input to the conversion-rate models, with clicks as trials and conversions as successes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from admart.feeds import AD_GROUP_KEYS
from admart.functions.arithmetic import sums
from admart.functions.columns import all_not_null, all_positive


def is_valid_trial() -> Column:
    """Check that the ad group keys are not null and conversions are between 0 and clicks."""
    return all_not_null(*AD_GROUP_KEYS) & col("conversions").between(0, col("clicks"))


def aggregate_ad_group_trials(df: DataFrame) -> DataFrame:
    """Sum valid clicks and conversions per ad group, excluding ad groups with no clicks."""
    valid_df = df.filter(is_valid_trial())
    return (
        valid_df.groupBy(*AD_GROUP_KEYS)
        .agg(*sums("clicks", "conversions"))
        .filter(all_positive("clicks"))
    )

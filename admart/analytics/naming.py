"""Campaign name analyses: objective classification, name history and campaign matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lead,
    struct,
    when,
)

from admart.feeds import CAMPAIGN_KEYS
from admart.functions.arithmetic import (
    comparable_ratio,
    coalesce_zero,
    sum_where,
    sums,
    sums_or_zero,
)
from admart.functions.columns import all_not_null
from admart.functions.metrics import ratio_columns
from admart.functions.names import (
    UNCLASSIFIED,
    normalise_name,
    matching_objectives,
    tokenize_name,
    classify_objective,
)
from admart.operators.components import connected_components
from admart.operators.frames import cast_money_to_double
from admart.operators.joins import lookup_join, with_group_totals
from admart.operators.summaries import summarise_campaigns
from admart.runtime import materialize


def classify_campaign_names(df: DataFrame) -> DataFrame:
    """Classify each platform's campaign names by objective and count the objectives each matches."""
    name_totals = (
        df.filter(all_not_null("campaign_name"))
        .groupBy("platform", "campaign_name")
        .agg(count("*").alias("row_count"), *sums("spend"))
    )
    match_count = array_size(matching_objectives()).alias("matching_objectives")
    result = name_totals.select(
        "platform",
        "campaign_name",
        classify_objective(),
        match_count,
        "row_count",
        "spend",
    )
    return cast_money_to_double(result)


def build_name_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each campaign's name and objective, with spend per version.

    A version is valid from its first reported day until, but not including, `valid_to`.
    """
    daily_names = (
        df.filter(all_not_null("ad_date", "campaign_id", "campaign_name"))
        .groupBy(*CAMPAIGN_KEYS, "ad_date")
        .agg(F.max("campaign_name").alias("campaign_name"), *sums("spend"))
    )
    day_window = Window.partitionBy(*CAMPAIGN_KEYS).orderBy("ad_date")
    name_changed = (
        ~lag("campaign_name").over(day_window).eqNullSafe(col("campaign_name"))
    )
    versions = (
        daily_names.withColumn("renamed", name_changed)
        .withColumn("version_no", count_if("renamed").over(day_window).cast("int"))
        .groupBy(*CAMPAIGN_KEYS, "version_no", "campaign_name")
        .agg(F.min("ad_date").alias("valid_from"), *sums_or_zero("spend"))
    )
    version_window = Window.partitionBy(*CAMPAIGN_KEYS).orderBy("version_no")
    return cast_money_to_double(versions).select(
        *CAMPAIGN_KEYS,
        "version_no",
        "campaign_name",
        classify_objective(),
        "valid_from",
        lead("valid_from").over(version_window).alias("valid_to"),
        "spend",
    )


def _aggregate_campaign_totals(df: DataFrame) -> DataFrame:
    return summarise_campaigns(
        df.filter(all_not_null("campaign_id")), ["spend", "conversions"]
    )


def find_cross_platform_names(df: DataFrame) -> DataFrame:
    """Find normalised names used on multiple platforms and flag the platform with the lowest CPA."""
    totals = (
        _aggregate_campaign_totals(df)
        .groupBy(normalise_name(), "platform")
        .agg(count("*").alias("campaign_count"), *sums_or_zero("spend", "conversions"))
        .filter(all_not_null("match_name"))
    )
    has_cpa = (col("spend") > 0) & (col("conversions") > 0)
    name_window = Window.partitionBy("match_name")
    comparison = totals.withColumn(
        "cpa", when(has_cpa, comparable_ratio("spend", "conversions"))
    ).withColumns(
        {
            "is_cheapest": has_cpa & (col("cpa") == F.min("cpa").over(name_window)),
            "platforms": count("*").over(name_window),
        }
    )
    return cast_money_to_double(
        comparison.filter(col("platforms") > 1).drop("platforms")
    )


def aggregate_by_name_word(df: DataFrame) -> DataFrame:
    """Aggregate metrics by campaign name word, including unclassified campaign counts and spend."""
    is_unclassified = col("campaign_objective") == UNCLASSIFIED
    word_totals = (
        _aggregate_campaign_totals(df)
        .withColumn("word", explode(tokenize_name()))
        .groupBy("word")
        .agg(
            count("*").alias("campaign_count"),
            *sums_or_zero("spend", "conversions"),
            count_if(is_unclassified).alias("unclassified_campaigns"),
            coalesce_zero(sum_where(is_unclassified, "spend")).alias(
                "unclassified_spend"
            ),
        )
    )
    return cast_money_to_double(word_totals).select(
        "word",
        "campaign_count",
        "spend",
        "conversions",
        *ratio_columns("cpa"),
        "unclassified_campaigns",
        "unclassified_spend",
    )


def build_campaign_families(df: DataFrame) -> DataFrame:
    """Group campaigns into families (connected components of shared names) with totals for each.

    Campaigns that share a name are linked to the one with the smallest key rather than pairwise,
    so the graph has at most one edge per campaign-name pair.
    """
    campaign_key = struct(*CAMPAIGN_KEYS)
    campaign_names = materialize(
        df.filter(all_not_null("campaign_id"))
        .groupBy(*CAMPAIGN_KEYS, "campaign_name")
        .agg(*sums("spend"))
        .select(campaign_key.alias("node"), normalise_name(), "spend")
    )
    edges = with_group_totals(
        campaign_names.filter(all_not_null("match_name")),
        ["match_name"],
        {"right": (F.min, "node")},
        ["node"],
    )
    components = connected_components(edges.select(col("node").alias("left"), "right"))

    members = materialize(
        campaign_names.groupBy("node")
        .agg(*sums_or_zero("spend"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    family_totals = members.groupBy("component").agg(
        F.min("node").alias("least"),
        count("*").alias("family_size"),
        array_size(collect_set("node.platform")).alias("platform_count"),
        F.sum("spend").cast("double").alias("family_spend"),
    )
    return lookup_join(members, family_totals, ["component"]).select(
        "node.*",
        col("least.platform").alias("family_platform"),
        col("least.campaign_id").alias("family_campaign_id"),
        "family_size",
        "platform_count",
        "family_spend",
    )

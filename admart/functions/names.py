"""Campaign name parsing: objective classification, normalisation and tokenisation."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from admart.functions.columns import ColumnOrName

# Keywords for each campaign objective, in priority order.
OBJECTIVE_KEYWORDS = {
    "Conversion": ("retarget", "remarket", "conversion", "shopping"),
    "Engagement": ("video", "influencer", "collab"),
    "Awareness": ("aware", "brand"),
    "Traffic": ("traffic", "search", "generic", "drive"),
}
UNCLASSIFIED = "Other"
OBJECTIVES = (*OBJECTIVE_KEYWORDS, UNCLASSIFIED)


def _objective_matches(name: ColumnOrName) -> list[Column]:
    """Return one column per objective: its label if the name contains a keyword, else null."""
    lowercase_name = lower(name)
    return [
        when(lowercase_name.rlike("|".join(map(re.escape, keywords))), objective)
        for objective, keywords in OBJECTIVE_KEYWORDS.items()
    ]


def classify_objective(name: ColumnOrName = "campaign_name") -> Column:
    """Return the first objective with a case-insensitive substring match in the name, or Other."""
    return coalesce(*_objective_matches(name), lit(UNCLASSIFIED)).alias(
        "campaign_objective"
    )


def matching_objectives(name: ColumnOrName = "campaign_name") -> Column:
    """Return all objectives with a keyword in the name, in priority order."""
    return array_compact(array(*_objective_matches(name)))


def normalise_name(name: ColumnOrName = "campaign_name") -> Column:
    """Lowercase the name and collapse punctuation to spaces for matching; return null if empty."""
    cleaned_name = regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", " ")
    return nullif(trim(cleaned_name), lit("")).alias("match_name")


def tokenize_name(name: ColumnOrName = "campaign_name") -> Column:
    """Split the name into distinct lowercase tokens of Unicode letters."""
    return array_distinct(regexp_extract_all(lower(name), lit(r"\p{L}+"), 0))

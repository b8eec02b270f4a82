"""Surrogate keys, hashed from natural keys so the fact table needs no dimension lookups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnull,
    lit,
    md5,
    struct,
    xxhash64,
)

from admart.feeds import CAMPAIGN_KEYS, GRAIN
from admart.functions.columns import ColumnOrName, as_column

KEY_SEPARATOR = "-"
NULL_PLACEHOLDER = "_null_"


def concat_key_parts(*parts: ColumnOrName) -> Column:
    """Concatenate key parts for hashing. Nulls get a placeholder to preserve their position."""
    values = [
        coalesce(as_column(part).cast("string"), lit(NULL_PLACEHOLDER))
        for part in parts
    ]
    return concat_ws(KEY_SEPARATOR, *values)


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Hash the key parts to a 32-character MD5 hex digest.

    Parts containing the separator can collide: ("a-b", "c") and ("a", "b-c") get the same key.
    The uniqueness checks report such collisions.
    """
    return md5(concat_key_parts(*parts))


def fingerprint(*values: ColumnOrName) -> Column:
    """Compute a 128-bit hash of values of any type, as a struct of `high` and `low`.

    Spark's hash skips nulls, so each value is prefixed with a null indicator.
    """
    parts = [part for value in values for part in (isnull(value), value)]
    high, low = (xxhash64(lit(salt), *parts) for salt in (1, 2))
    return struct(high.alias("high"), low.alias("low"))


def platform_key() -> Column:
    """Return the platform surrogate key."""
    return surrogate_key("platform").alias("platform_key")


def campaign_key() -> Column:
    """Return the campaign surrogate key. Campaign IDs are unique only within a platform."""
    return surrogate_key(*CAMPAIGN_KEYS).alias("campaign_key")


def ad_performance_key() -> Column:
    """Return the surrogate key for the fact grain: platform, date, campaign and ad group."""
    return surrogate_key(*GRAIN).alias("ad_performance_key")

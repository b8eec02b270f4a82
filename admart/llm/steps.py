"""Query plan helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform

from admart.runtime import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and have Spark delete its upstream shuffle files.

    This limits an operator's peak disk usage to its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A DataFrame captures this setting when it is created, hence the select("*").
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding recomputation, e.g. inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]

"""Fixed-size, mergeable sketches for approximate distinct counts without shuffling every value."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# 2 ** 14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
SKETCH_PRECISION = 14


def distinct_sketch(*names: str) -> Column:
    """Build a HyperLogLog sketch over tuples of columns of any type, skipping rows with a null."""
    columns = [f"`{name}`" for name in names]
    not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    hash_sql = f"CASE WHEN {not_null_sql} THEN xxhash64({', '.join(columns)}) END"
    return expr(f"hll_sketch_agg({hash_sql}, {SKETCH_PRECISION})")

"""Reference SQL queries for cross-checking job results in DuckDB.

A job's query is `sql/<job>.sql` in the job's own package. The queries are deliberately simple and
share no code with the jobs, so a bug would have to occur in both to go undetected. They expect the
input tables to be registered as views of the same name, and may use the shared relations defined in
`admart/sql`.
"""

import re
from collections.abc import Callable
from importlib.resources import files

# In dependency order: each relation may reference those before it.
SHARED_RELATIONS = (
    "ad_rows",
    "name_objectives",
    "campaigns",
    "fact_rows",
    "rollup_rows",
    "metric_values",
    "range_breaches",
    "funnel_steps",
    "row_faults",
    "relation_sizes",
    "check_failures",
    "revisions",
    "merged_rows",
    "feed_headers",
    "csv_lines",
    "csv_records",
)


def build_job_sql(job: Callable) -> str | None:
    """Return a job's self-contained reference SQL, or None if the job has no SQL equivalent."""
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return (
        prepend_shared_relations(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_relations(query: str) -> str:
    """Prepend CTEs for the shared relations that a query depends on, directly or transitively."""
    ctes: list[str] = []
    for name in reversed(SHARED_RELATIONS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            body = (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
            ctes.insert(0, f"{name} AS (\n{body})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query

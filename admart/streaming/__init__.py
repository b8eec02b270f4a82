"""Structured Streaming jobs that keep tables up to date as reports arrive.

Reports can arrive months late and must never be dropped, so no watermarks are used. Spark's state
store holds only totals per platform and day, so its size is bounded by the date range. State that
grows with data volume is kept in Parquet tables partitioned by month, and each batch reads only
the affected partitions.

Each class in this package manages a set of warehouse tables. Its `writers` can be started with any
trigger, and `read` returns the stored result.
"""

"""Statistical models of advertising performance.

All work that scales with the data runs in Spark. Where a few parameters are solved for in Python,
the input is a set of sufficient statistics whose size is independent of the row count.
"""

"""Campaign performance analyses. Each takes `df`: unified report rows with exact monetary values.

All analyses aggregate before applying window functions. Windows therefore see one row per key and
day, week or month, so partition size is bounded by the date range, not by a campaign's row count.
"""

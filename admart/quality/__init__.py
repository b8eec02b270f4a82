"""Data quality rules, the check suite, and row-level violation reports."""

"""Merge late-arriving and restated report rows, and audit the resulting changes."""

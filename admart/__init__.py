"""Advertising analytics on Spark: load, conform, model, validate and publish daily ad reports."""

__version__ = "0.2.0"

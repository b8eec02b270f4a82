"""DataFrame transformations for the data model, and skew-safe operators shared across jobs."""

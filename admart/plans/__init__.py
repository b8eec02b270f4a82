"""End-to-end jobs: load the reports, build the model, release it and export it."""

"""Read input tables and CSV reports, and write tables and exports."""

"""Read-only jobs that report data quality issues in the raw feed and the fact table, and quantify their impact."""

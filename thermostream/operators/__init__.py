"""DataFrame operators: enrichment, alarms, statistics, quality checks and models."""

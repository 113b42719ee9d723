"""Reading the telemetry tables, the catalog and the files behind tables."""

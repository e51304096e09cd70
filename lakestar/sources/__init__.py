"""Sources and sinks: Parquet folders, catalog tables and landed CSV lines."""

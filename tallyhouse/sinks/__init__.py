"""Output sinks: Parquet tables, tables with merge support, and CSV and JSON reports."""

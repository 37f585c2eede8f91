"""Input sources: typed Parquet tables, a folder of CSV files, or an archive of CSV files."""

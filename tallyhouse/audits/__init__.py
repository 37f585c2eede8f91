"""Data quality audits for input files and stored tables."""

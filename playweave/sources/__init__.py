"""Readers and writers for Parquet tables, text dumps, reports and versioned directories."""

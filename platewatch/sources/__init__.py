"""I/O for Parquet tables, CSV exports, JSON payloads and scratch directories."""

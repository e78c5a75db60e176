"""Readers and writers for Parquet tables, versioned outputs, databases, CSV and JSON."""

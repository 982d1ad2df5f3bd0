"""Readers and writers: CSV exports, delivered files, and the Parquet and SQL stores."""

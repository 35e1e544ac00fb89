"""Data sources and sinks: API fetches, JSON documents, Parquet and CSV."""

"""Data sources and incremental ingestion."""

"""Incremental ingestion of readings that arrive late or corrected."""

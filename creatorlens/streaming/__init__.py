"""Incremental, restartable ingestion of landed post payloads."""

"""Schemas and readers for stored tables, landed payloads and JSON Lines logs."""

"""Readers, ingest checks and writers for survey and landings tables."""

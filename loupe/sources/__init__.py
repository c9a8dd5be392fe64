"""Readers and writers for tables, text and image files, reports and upsert tables."""

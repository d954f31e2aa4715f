"""Readers and writers: landed tables, JSON files, broker records, lake listings."""

"""Readers and writers: landed tables, CSV exports, message topics, bundles."""

"""Readers and writers for tables, CSV and JSON files, object stores, topics and databases."""

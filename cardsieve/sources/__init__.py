"""Readers and writers for tables, CSV exports, message topics and decision stores."""

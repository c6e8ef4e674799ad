"""Scans and sinks: landing tables, CSV, JDBC, rate documents and layer tables."""

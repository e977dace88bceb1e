"""Readers and writers for date-partitioned lake tables, delivered files and the catalog."""

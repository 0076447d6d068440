"""Versioned tables: partitions are rewritten to new folders, then swapped in the catalog."""

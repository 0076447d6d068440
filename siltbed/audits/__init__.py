"""Audit reports for logs, consumers, schemas, merges and tables.

Audits take DataFrames and never modify their inputs, so they work on both live tables and dumps.
``identity`` and ``partition_by`` list column names, as in ``TableSpec``. A table partition is
called a group to distinguish it from a log partition.
"""

"""Decode Avro records into typed columns, across encodings and schema versions."""

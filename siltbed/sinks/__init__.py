"""Sinks other than versioned tables: relational databases and batch directories."""

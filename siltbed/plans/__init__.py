"""Read and write planning for a run: topic settings, offset ranges and inserts."""

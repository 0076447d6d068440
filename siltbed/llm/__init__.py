"""Operators that turn a raw corpus into training data for language models.

Each operator takes DataFrames and the column names it needs. Intermediate results are checkpointed
to ``spark.checkpoint.dir``, so losing an executor only requires rerunning that executor's tasks.
"""

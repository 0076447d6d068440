"""Structured Streaming equivalents of the batch operations.

Functions here return an unstarted ``DataStreamWriter``; the caller sets the checkpoint location and
the trigger. Every sink is idempotent when Spark replays the last micro-batch after a restart.
"""

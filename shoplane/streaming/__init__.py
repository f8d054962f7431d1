"""Structured Streaming jobs.

Every job takes a streaming DataFrame of topic records, an output folder and a
checkpoint folder, and returns the started ``StreamingQuery``.  File sinks are
exactly-once through their checkpoint.  ``foreachBatch`` sinks are
at-least-once, so each one writes exactly one folder per ``batch_id`` and
overwrites only that folder: a batch replayed after a crash replaces its own
output instead of adding to it.
"""

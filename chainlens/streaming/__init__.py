"""Structured Streaming jobs over the price topic, landed responses and feeds.

Every job takes a streaming DataFrame and folders for its sinks and
checkpoint.  Sinks written from `foreachBatch` overwrite the micro-batch's
own `batch_id=N` partition, so a batch replayed after a failure replaces its
rows instead of adding copies; aggregating jobs keep their state in the
checkpoint and republish the complete result.
"""

"""Incremental versions of the flow on Structured Streaming.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch's output below ``<sink>/batch_id=<n>`` with overwrite, so a
batch that is replayed after a failure replaces its own earlier output
instead of adding to it.  Results are read back as the union of the batches.
"""

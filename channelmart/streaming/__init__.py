"""Incremental loads with Structured Streaming.

Each stream runs ``foreachBatch`` with outputs written per micro-batch into
folders named by the batch id. A replayed batch rewrites exactly its own
folders and reads only earlier batches' state, so a restart from the
checkpoint neither loses nor doubles rows.
"""

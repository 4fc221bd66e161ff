"""Structured Streaming ingestion of variant calls.

Both jobs read the call table as a file stream with a declared schema and
process it in micro-batches through ``foreachBatch``.  Each batch writes its
rows into its own ``batch=<id>`` folder with ``overwrite``, so a batch that is
replayed after a failure replaces its own output and nothing is doubled; the
stream checkpoint records which batches are done, so a restart resumes after
the last committed batch.  The final tables are compactions of the batch log
(one grouped aggregate), written with ``overwrite``.
"""

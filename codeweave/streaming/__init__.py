"""Structured Streaming jobs over the event log.

Every job reads the log as a file stream, decodes records with the same
stateless expressions as the batch jobs, and merges each micro-batch into
versioned Parquet tables inside ``foreachBatch``.  A micro-batch writes its
tables under its batch id and then a commit marker, so a batch replayed after a
failure or restart finds its marker and changes nothing: the file sink is
at-least-once, the merges are idempotent.  All state lives in those tables,
never in Spark's state store, so late records are never dropped.
"""

"""DataFrame -> DataFrame operators: parsing into the syntax table, graph layers,
merges and analyses.  Each is usable in batch jobs and inside foreachBatch."""

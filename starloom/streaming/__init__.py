"""Structured Streaming jobs over arriving extract files.

Every job reads its extract as a file stream (in order of arrival, many files per
micro-batch), writes through ``foreachBatch`` into tables partitioned by batch id with
dynamic partition overwrite, and keeps its progress in a checkpoint folder. A batch
that is replayed after a stop overwrites exactly its own partition, so output is
neither lost nor doubled.
"""

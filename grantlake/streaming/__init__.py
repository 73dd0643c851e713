"""Continuous ingest with Structured Streaming.

Raw rows arrive as new files in source folders.  Each stream reads its
folder with a declared schema; every micro-batch appends its rows, reduced
to one row per key, to a keyed log.  The current table is the per-key
*minimum* under the cleaning's ordering over the log; ``min`` is
associative, commutative and idempotent, so after any sequence of batches
the table equals the batch cleaning over all rows read, whatever their
order or split, and a batch replayed after a failure (its folder is
rewritten whole) cannot double anything.  Batches cost work in proportion
to their own size; result tables are republished, and logs compacted,
after each run of available files.

The stream checkpoints (in the shared checkpoint folder) record which
files each batch read, so a restarted stream neither skips nor rereads a
file.  Result tables are published as complete versions.
"""

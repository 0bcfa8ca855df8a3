"""Structured Streaming jobs.

Each job processes the input files that have arrived since its last run, updates its tables after
every micro-batch, and returns the current result. Pass the same ``store_dir`` to resume.

Responses can arrive days late and must still be processed, so there are no watermarks. State is stored
per key in RocksDB, and each batch writes only the affected keys. Writes are idempotent: a batch replayed
after a restart writes the same keys and values, so no data is lost or duplicated.
"""

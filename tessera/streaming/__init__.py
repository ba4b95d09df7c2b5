"""Incremental jobs: Structured Streaming queries and shard-by-shard merges into stored tables.

Every job keeps its progress in a folder it is given (a checkpoint, an update log keyed by
micro-batch id, or a ledger of merged inputs), so a rerun after a stop neither loses nor
double-counts input: a replayed micro-batch overwrites its own log partition, and a merged
shard or batch is recorded and skipped.
"""

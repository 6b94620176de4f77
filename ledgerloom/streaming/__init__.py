"""Streaming jobs that incrementally update tables as files and blocks arrive.

Blocks can be duplicated, out of order or weeks late, and none may be dropped, so no job sets a
watermark. State is kept small and stored off-heap in RocksDB state stores. Writes are idempotent:
a replayed batch overwrites its previous output. Results are therefore independent of batch size,
arrival order and restarts.
"""

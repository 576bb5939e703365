"""Structured Streaming jobs: current-table ingestion, fieldwork monitoring, sessions, rosters.

Every job reads exports as file streams with a declared schema, keeps its
progress in a checkpoint folder (so a stopped job restarts where it left off),
and writes through ``foreachBatch`` into versioned tables whose commits are
keyed by batch id, so a replayed batch is never applied twice.
"""

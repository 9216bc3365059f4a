"""Structured Streaming jobs. Each keeps its progress in a checkpoint folder,
so a stopped stream restarts where it left off; writes inside
`foreachBatch` are idempotent, so a replayed micro-batch changes nothing."""

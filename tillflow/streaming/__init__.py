"""Structured Streaming jobs over arriving raw files, with checkpointed,
restartable progress and idempotent micro-batch sinks."""

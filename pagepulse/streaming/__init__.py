"""Structured Streaming forms of the jobs, with checkpointed, idempotent sinks."""

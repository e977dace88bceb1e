"""Structured Streaming jobs. All resume from their checkpoints with exactly-once semantics."""

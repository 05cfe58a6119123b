"""Structured Streaming versions of the counting jobs, with checkpointed state."""

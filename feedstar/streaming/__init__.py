"""Structured Streaming versions of the fact marts and of the incremental load."""

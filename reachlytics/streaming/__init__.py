"""Structured Streaming versions of the jobs: incremental, checkpointed and restartable."""

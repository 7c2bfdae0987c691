"""Structured Streaming forms of the jobs: checkpointed, restartable, exactly-once outputs."""

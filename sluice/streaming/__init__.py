"""Structured Streaming jobs: closed-interval counts, sensor outcomes, upserts and
dataset consumers.  Each runs with a checkpoint, so a restart resumes where the
previous run stopped, and writes through an exactly-once or idempotent sink."""

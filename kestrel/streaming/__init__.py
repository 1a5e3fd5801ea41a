"""Structured Streaming jobs: per-interval block-listed counts, new versus
returning visitors, running term counts and expiring term runs.  Every job
takes a checkpoint location and writes idempotently per micro-batch."""

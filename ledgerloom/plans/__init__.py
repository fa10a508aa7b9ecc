"""Idempotent end-to-end batch jobs that read from input paths and write their outputs."""

"""Idempotent batch jobs that each take input paths and an output directory."""

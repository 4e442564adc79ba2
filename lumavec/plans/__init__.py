"""Idempotent batch jobs that compose operators and write their output tables."""

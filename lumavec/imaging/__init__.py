"""Executor-side helpers for decoding individual images and preprocessing them for model input."""

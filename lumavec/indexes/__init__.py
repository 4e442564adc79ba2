"""Persistent, named indexes."""

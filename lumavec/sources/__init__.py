"""Readers and writers for tables, file directories, streams and change feeds."""

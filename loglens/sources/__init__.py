"""Readers for the raw tables, topic messages and log lines, and file sinks."""

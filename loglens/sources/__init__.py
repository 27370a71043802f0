"""Readers and writers: stored tables, broker topics and log files."""

"""Readers and writers: stored tables, landed API responses and the HTTP source."""

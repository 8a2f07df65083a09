"""Readers and writers: layer tables, topic streams and the message format."""

"""Readers for stored tables, landing folders and feed-topic records."""

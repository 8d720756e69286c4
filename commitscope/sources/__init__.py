"""Readers and writers: stored tables, JSON commit documents, the raw feed,
access logs and text corpora."""

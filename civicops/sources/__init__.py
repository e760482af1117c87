"""Readers and writers: stored tables, databases, keyed cells, documents, files and logs."""

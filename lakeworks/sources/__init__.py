"""Readers and writers: files, schema censuses and JDBC."""

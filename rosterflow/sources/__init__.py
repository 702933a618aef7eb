"""Readers and writers: source tables, association records, tab-delimited text, XML."""

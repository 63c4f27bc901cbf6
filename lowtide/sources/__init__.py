"""Readers and writers: source tables, delimited files, layer tables and the catalog."""

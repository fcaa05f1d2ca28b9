"""Readers and writers for input tables, the output store, dump files and JDBC."""

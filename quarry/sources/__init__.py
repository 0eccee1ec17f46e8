"""Readers and writers for files and JDBC databases."""

"""Readers: files, catalog tables and views, JDBC, generated tables."""

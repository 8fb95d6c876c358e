"""Readers and writers: raw tables, the table store, CSV, JSON feeds,
workbooks, JDBC and lineage stamping."""

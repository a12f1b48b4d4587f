"""Readers and writers: raw tables, layers, reports and document collections."""

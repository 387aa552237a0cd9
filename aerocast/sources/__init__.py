"""Readers and writers: tables, payload and topic streams, grid files, CSV and registry files."""

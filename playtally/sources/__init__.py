"""Readers and writers for input files, data stores and serving tables."""

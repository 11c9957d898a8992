"""Readers and writers for input tables, source files, result files and persisted tables."""

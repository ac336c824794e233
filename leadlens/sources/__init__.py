"""Readers and writers for the tables, files and artifacts the library uses."""

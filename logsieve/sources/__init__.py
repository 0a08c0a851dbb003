"""Readers and writers for the log tables and their text layouts."""

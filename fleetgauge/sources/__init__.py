"""Readers and writers for input tables, persisted tables, JSON envelopes, text files and keyed files."""

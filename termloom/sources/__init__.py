"""Readers and writers for text corpora, line-based formats and tables that support upserts."""

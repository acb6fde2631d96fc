"""Readers and writers: Parquet tables, SequenceFiles, plain text, saved stages, model text."""

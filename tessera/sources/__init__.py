"""Readers and writers: Parquet tables, text files, graph files, record files and report sinks."""

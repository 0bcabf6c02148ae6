"""Readers and writers: declared schemas, table loading, file sinks."""

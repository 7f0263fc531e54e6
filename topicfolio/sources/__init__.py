"""Readers and writers: declared-schema scans of the input tables and the export sinks."""

"""Structured Streaming jobs that keep the works table, topic counts and latest marts current.

Progress and operator state live in the query's checkpoint folder, so a
stopped query resumes where it left off with nothing lost or counted twice.
Large state (every distinct item seen) is kept in a RocksDB state store.
"""

"""Batch sinks (files, JDBC, document store, catalog tables) and catalog helpers."""

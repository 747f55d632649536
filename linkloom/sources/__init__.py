"""Readers and writers for link dumps, graph stores, reports and persisted tables."""

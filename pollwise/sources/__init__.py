"""Declared schemas, readers and writers, the estimates store and the keyed poll table."""

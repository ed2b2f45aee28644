"""Readers and writers: broker messages, stored tables, JDBC, saved models."""

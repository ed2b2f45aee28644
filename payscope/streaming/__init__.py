"""Structured Streaming pipelines: ingest, alerts, running state, audited sinks."""

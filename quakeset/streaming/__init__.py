"""Structured Streaming ingestion of waveform files as they arrive."""

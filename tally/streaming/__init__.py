"""Structured Streaming: record sources, keyed stores written per batch, click and word streams, sinks."""

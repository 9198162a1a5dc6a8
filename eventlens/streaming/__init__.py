"""Structured Streaming jobs that keep reports current as load batches or files land."""

"""Streaming jobs, their sinks and the per-batch SQL hook."""

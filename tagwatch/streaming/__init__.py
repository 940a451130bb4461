"""Structured Streaming jobs that keep audit tables current as events arrive."""

"""Structured Streaming jobs and the helpers that replay stored logs through them."""

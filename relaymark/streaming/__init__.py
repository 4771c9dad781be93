"""Structured Streaming jobs that read a topic under a consumer name."""

"""Structured Streaming jobs. Late data must always be processed, so no job sets a watermark."""

"""Structured Streaming jobs: watermarked windows, per-key state, update logs and maintained tables."""

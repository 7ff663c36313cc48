"""Structured Streaming jobs and the keyed listing table they maintain."""

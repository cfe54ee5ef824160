"""Structured Streaming jobs: continuous page landing and silver tickets."""

"""Structured Streaming jobs: fact upkeep, monthly counters, late-delivery alerts and delay anomalies."""

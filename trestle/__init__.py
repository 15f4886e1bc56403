"""Batch and streaming analytics for engineering, procurement and construction projects, on Spark."""

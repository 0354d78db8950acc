"""Restartable multi-step pipelines that publish their results atomically."""

"""Restartable Structured Streaming jobs for continuous loading and reporting."""

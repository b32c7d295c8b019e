"""Structured Streaming jobs that publish the window reports continuously."""

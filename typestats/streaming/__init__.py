"""Structured Streaming: folding export files into the archive as they arrive."""

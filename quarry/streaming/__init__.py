"""Structured Streaming runners, sinks and stateful operators."""

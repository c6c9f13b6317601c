"""Structured Streaming jobs over landed stay and weather files."""

"""Streaming jobs that parse, validate and store the incoming feeds."""

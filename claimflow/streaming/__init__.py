"""Structured Streaming jobs over a landing area that receives files as they arrive."""

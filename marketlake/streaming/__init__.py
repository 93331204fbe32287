"""Structured Streaming jobs over the tick stream and the message topics."""

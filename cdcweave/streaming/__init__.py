"""Structured Streaming capture over a landing folder of change pages (``continuous``) or poll responses (``polls``)."""

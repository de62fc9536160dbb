"""Decoders for landed tables and the price topic, plus the writers (sinks)."""

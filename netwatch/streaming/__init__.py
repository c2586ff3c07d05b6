"""Structured Streaming jobs: detector, decoder, windowed shares, report stream, log publisher."""

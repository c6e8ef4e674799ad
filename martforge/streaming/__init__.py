"""Structured Streaming jobs for order messages: decode, dead letters, Silver, monitors."""

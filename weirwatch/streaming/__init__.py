"""Structured Streaming jobs that can be restarted without losing or duplicating output."""

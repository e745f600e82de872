"""Structured Streaming jobs that keep the incident and daily tables current as reports land."""

"""Sensor network coverage and placement."""

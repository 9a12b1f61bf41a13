"""Pollution and health risk by zone and ward."""

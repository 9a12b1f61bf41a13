"""Analyses of the relationship between PM2.5 and weather."""

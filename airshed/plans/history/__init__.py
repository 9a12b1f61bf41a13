"""Maintenance jobs for the stored measurement history."""

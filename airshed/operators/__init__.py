"""Reusable DataFrame transformations shared by the jobs in ``airshed.plans``."""

"""Air-quality and weather analytics for sensor networks, built on Apache Spark."""

__version__ = "0.1.0"

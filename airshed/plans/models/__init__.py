"""Models trained on historical measurements."""

"""Scalar column expressions. All run in the JVM and none raises on invalid input."""

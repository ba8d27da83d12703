"""Scalar column expressions: name handling, unit conversion, number parsing."""

"""Column expressions: time, sun position, energy, error metrics and text."""

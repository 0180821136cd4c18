"""Sketch-based estimates and reproducible random sampling."""

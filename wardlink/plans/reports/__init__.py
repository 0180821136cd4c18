"""Summary tables and survival curves for study reports."""

"""Tests for the operators that prepare LLM training data."""

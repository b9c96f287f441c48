"""Test helpers: synthetic data, assertions and pure Python reference implementations."""

"""Test helpers: row builders, comparison utilities and naive reference implementations."""

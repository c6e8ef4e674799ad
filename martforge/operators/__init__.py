"""Reusable DataFrame operators: ordered dedup, quality checks, history, skew-safe ordering."""

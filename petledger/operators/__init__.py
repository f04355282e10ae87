"""Reusable DataFrame operators: numbering, first row per key, top-k, period compare, stacking."""

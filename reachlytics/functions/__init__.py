"""Shared column expressions: dates, guarded ratios, rounding, ranks and CSV parsing."""

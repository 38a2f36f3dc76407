"""Reusable DataFrame steps: resampling, windows, profiling, cleaning, models."""

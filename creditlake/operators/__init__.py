"""Relational operators built from DataFrame primitives.

Each takes DataFrames and returns a DataFrame. None collects rows; what
reaches the driver is bounded by the calendar or by column counts.
"""

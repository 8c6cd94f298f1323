"""Structured Streaming jobs over feeds that arrive as appended Parquet files.

Every job keeps its progress in a checkpoint folder and writes through a
sink whose commits are tied to that progress, so a job stopped at any point
and started again neither loses nor repeats a row.
"""

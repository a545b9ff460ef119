"""Spark jobs that turn landed market data into clean, typed tables.

The library starts from landed data (feed lines, saved pages, ZIP archives,
positioned report text, a legacy price table) and ends at keyed tables.
Every job is a plain function from DataFrames to DataFrames; the domain
modules live in :mod:`marketframe.plans`.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

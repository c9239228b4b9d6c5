"""Equity screening on Spark: load end-of-day prices, find surges in traded value, report on the companies."""

__version__ = "0.1.0"

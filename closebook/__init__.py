"""Closebook: a warehouse of daily exchange prices on Apache Spark."""

__version__ = "0.1.0"

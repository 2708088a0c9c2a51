"""Forecourt: Spark jobs for cleaning, reporting and market analysis of used-car listings."""

__version__ = "0.1.0"

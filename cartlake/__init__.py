"""Cartlake: a Spark pipeline from raw e-commerce clickstream data to a tested sales warehouse."""

__version__ = "0.1.0"

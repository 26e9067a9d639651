"""PySpark batch, streaming and machine learning jobs for e-commerce data."""

__version__ = "0.1.0"

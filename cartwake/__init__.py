"""Clean, curate and analyse e-commerce clickstream events with PySpark."""

__version__ = "0.1.0"

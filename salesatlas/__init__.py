"""A sales data warehouse with geographic data, built and queried with PySpark."""

__version__ = "0.1.0"

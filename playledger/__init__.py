"""A listening-history lakehouse on Spark: raw pages, cleaned tables, a warehouse and reports."""

__version__ = "0.1.0"

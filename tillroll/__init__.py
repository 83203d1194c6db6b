"""Retail order analytics on Spark: cleaning, star schema, sales reports and customer segments."""

__version__ = "0.1.0"

"""Delivery-performance analytics for online marketplaces, on Apache Spark."""

__version__ = "0.2.0"

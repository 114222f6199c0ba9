"""Starsift: text features, price correlation and browsing for product reviews, on Spark."""

__version__ = "0.1.0"

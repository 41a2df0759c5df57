"""Tillhouse: an online shop's app-log, trade and ad-click warehouse on Apache Spark."""

__version__ = "0.1.0"

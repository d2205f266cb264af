"""Spark pipeline that parses crawled public-procurement pages into an incrementally updated tender table."""

__version__ = "0.1.0"

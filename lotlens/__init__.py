"""Spark jobs that turn jewelry-auction documents and listings into a queryable warehouse."""

__version__ = "0.1.0"

"""Spark jobs that turn a factory's landed form submissions into staging tables, fact tables and reports."""

__version__ = "0.1.0"

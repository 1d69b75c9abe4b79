"""Spark jobs for DNA read alignment and related data processing."""

__version__ = "0.1.0"

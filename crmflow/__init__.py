"""Spark jobs that turn saved CRM API responses into tables for reporting."""

__version__ = "0.1.0"

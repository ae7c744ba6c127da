"""Batch jobs and reports, composed from sources, operators and sinks."""

"""Readers for API pages, change feeds, snapshot documents, definitions and staging."""

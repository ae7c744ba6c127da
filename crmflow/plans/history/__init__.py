"""Change history for deals and contacts."""

"""Sales reports and predictions over the staged deals."""

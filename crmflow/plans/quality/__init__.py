"""Data quality reports: invalid values, late deliveries and reconciliation with the CRM."""

"""Column expressions for strings, numbers, timestamps and JSON in CRM data."""

"""File and table exports for consumers outside the warehouse."""

"""Jobs that audit, unpack, compare and recover paginated extracts."""

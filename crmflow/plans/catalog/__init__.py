"""Jobs that build the property catalog and validate records against it."""

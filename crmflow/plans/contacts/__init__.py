"""Contact data cleansing and contact-to-deal links."""

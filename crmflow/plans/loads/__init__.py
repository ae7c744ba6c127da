"""Load jobs that stage records and merge them into current-state tables."""

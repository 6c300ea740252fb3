"""Flight delay models. Each is fitted on aggregates, so flights are scanned once regardless of iteration count."""

"""Column expressions and table-level function jobs (calendar keys, identifiers, attributes)."""

"""Generic DataFrame operators: dedup, merges, surrogate keys, joins, key audits."""

"""DataFrame operators: path keys, record assembly, checks, joins, ids and duplicates."""

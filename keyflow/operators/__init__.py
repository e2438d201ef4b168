"""DataFrame-to-DataFrame operators: transforms, aggregates, joins, windows."""

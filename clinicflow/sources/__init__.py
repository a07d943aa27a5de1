"""Table definitions, typed readers and the versioned table store."""

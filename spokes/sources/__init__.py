"""Table specs, typed readers and writers, and the external sources."""

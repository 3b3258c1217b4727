"""The report model: measures evaluated along table relationships."""

"""DataFrame operators: additive aggregation, ranking, keys and quality checks."""

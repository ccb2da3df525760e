"""Row-level column expressions that derive an output column from input columns."""

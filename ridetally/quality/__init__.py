"""Data quality checks on the trips and lookup: rows the report drops and issues it misses."""

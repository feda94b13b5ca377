"""Migration business logic: journal transformations, balance checks, data quality gates and reporting."""

"""Data quality checks and audit samples for assessing a journal and prioritizing repairs."""

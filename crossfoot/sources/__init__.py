"""Readers and writers for the Parquet export, CSV deliveries and outputs, and stored tables."""

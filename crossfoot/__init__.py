"""Migrate, validate and audit double-entry ledgers on Apache Spark."""

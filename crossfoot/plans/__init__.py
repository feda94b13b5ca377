"""Multi-step jobs that read and write the store: initial load, migration and incremental updates."""

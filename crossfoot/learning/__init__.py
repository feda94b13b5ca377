"""Models trained on the ledger. Results are deterministic and independent of input row order."""

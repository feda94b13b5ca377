"""Ledger jobs implemented as Structured Streaming queries over continuously arriving files.

Accounting must include all late-arriving data, so these jobs use no watermarks and retain state
indefinitely. Results do not depend on arrival order, batching or restarts.
"""

"""Star schema definition and incremental warehouse maintenance."""

"""Reports on the housing market and its listings."""

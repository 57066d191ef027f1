"""DataFrame -> DataFrame operators for panel data."""

"""Reports on the stored yearly financials."""

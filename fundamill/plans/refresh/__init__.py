"""Jobs that plan and run the refresh of yearly financials from fetched pages."""

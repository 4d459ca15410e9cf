"""Jobs that load, enrich and audit the securities table."""

"""Jobs that identify peer companies from page links or financial similarity."""

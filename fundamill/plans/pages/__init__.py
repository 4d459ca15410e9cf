"""Jobs that extract data from the fetch log and monitor page changes."""

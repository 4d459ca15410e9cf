"""Settings shared by all jobs."""

import os
from datetime import date, datetime

# Default as-of timestamp. Jobs use this instead of reading the wall clock, so that runs are
# reproducible.
AS_OF = datetime(2024, 6, 16, 12)
# Default start date for backfills.
FIRST_FETCH_DAY = date(2024, 4, 1)

# Base URL of the site that company pages and search results were fetched from.
SITE = os.environ.get("FUNDAMILL_SITE", "https://example.com")

"""Jobs that validate statements delivered as raw cell text and merge them into the fact table."""

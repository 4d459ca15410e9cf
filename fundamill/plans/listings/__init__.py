"""Jobs that parse exchange listing files and track their changes over time."""

"""Load jobs for tables stored in a relational database."""

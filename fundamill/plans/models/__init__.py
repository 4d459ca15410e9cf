"""Models trained across all securities, each reporting metrics on a holdout set."""

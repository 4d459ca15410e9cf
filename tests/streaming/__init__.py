"""Tests for streaming jobs, covering late data, duplicates and restarts."""

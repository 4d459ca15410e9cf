"""Tests that run the jobs on small tables with hand-computed expected results."""

"""Tests comparing the general-purpose operators with brute-force reference implementations."""

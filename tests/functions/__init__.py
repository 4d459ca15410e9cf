"""Tests for the column expressions."""

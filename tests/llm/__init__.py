"""Tests for the corpus operators. All texts, pages, URLs and chats are synthetic."""

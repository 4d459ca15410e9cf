"""Maintain the network endpoint list from landed downloads. No network requests are made."""

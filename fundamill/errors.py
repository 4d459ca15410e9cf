"""Exceptions for invalid job invocations. Bad records are rejected instead of raising."""


class UsageError(ValueError):
    """Raised when an argument or setting is missing or refers to something that does not exist."""

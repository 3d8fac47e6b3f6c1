"""Exceptions for invalid input that the data producer or operator must fix."""


class InputError(ValueError):
    """Base class for input errors. The CLI logs a one-line message and exits with status 1."""


class ColumnError(InputError):
    """Raised when an input is missing required columns or has ambiguous column names."""


class EmptyInboxError(InputError):
    """Raised when a file is requested but the inbox has no pending files."""

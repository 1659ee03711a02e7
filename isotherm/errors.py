"""Custom exceptions raised by the library."""


class RejectedInputError(ValueError):
    """Raised in strict mode for invalid input that would otherwise be skipped or quarantined."""

"""User-facing exceptions."""


class InputError(ValueError):
    """Raised when an input or setting is missing, unreadable or malformed."""

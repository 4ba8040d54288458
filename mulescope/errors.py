"""Exceptions that callers may want to handle separately."""


class NotEnoughData(ValueError):
    """Raised when the input is valid but has too little data to train a model."""

"""Errors raised by the library."""


class InputError(ValueError):
    """Raised when a job's input is unusable or fails strict-mode validation."""


class LimitError(RuntimeError):
    """Raised when an object that every task holds in memory, such as a panel or a model, exceeds its size limit."""

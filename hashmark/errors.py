"""Exceptions that callers can handle."""


class SchemaError(ValueError):
    """An input is missing a required column."""


class MissingDataError(RuntimeError):
    """A job needs a stored table or season that has not been built yet."""


class RejectedInputError(RuntimeError):
    """A payload or file failed validation, and the caller chose to fail rather than skip it."""

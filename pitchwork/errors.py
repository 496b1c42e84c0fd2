"""Exceptions for expected job failures, with user-facing messages."""


class PitchworkError(Exception):
    """Base class for errors that abort a job. The message explains the cause."""


class MissingInputError(PitchworkError):
    """A required raw table, stored table or saved model does not exist."""


class WriteError(PitchworkError):
    """A table write failed. The last complete version remains intact."""


class ValidationError(PitchworkError):
    """The prepared data failed validation for model training."""

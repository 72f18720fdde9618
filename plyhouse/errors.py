"""Exceptions that callers can handle, with user-facing error messages."""


class PlyhouseError(Exception):
    """Base class for errors raised by this library."""


class DumpError(PlyhouseError):
    """A required dump is missing or cannot be decompressed."""


class TableError(PlyhouseError):
    """A catalog table has an unexpected location or column types."""


class UnknownReportError(PlyhouseError):
    """The requested report was not found in the report folder."""


class QuestionError(PlyhouseError):
    """A question could not be translated to SQL, or the generated SQL is not allowed to run."""


class NotEnoughGamesError(PlyhouseError):
    """There are too few usable games to train on."""


class NotConvergedError(PlyhouseError):
    """An iterative fit did not converge to the requested tolerance within its iteration limit."""


class ModelError(PlyhouseError):
    """A model or its scaler is missing, incomplete or too large to send to tasks."""

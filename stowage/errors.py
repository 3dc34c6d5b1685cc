"""Exceptions raised by Stowage."""


class StowageError(Exception):
    """Base class for all Stowage exceptions."""


class InvalidOption(StowageError, ValueError):
    """A name, option or parameter is malformed or conflicts with another."""


class UnsupportedType(StowageError):
    """A column's data type is not supported by the table or by Spark."""


class NotFound(StowageError):
    """The named table or namespace does not exist."""


class AlreadyExists(StowageError):
    """The table or namespace already exists, and the operation is not allowed to modify it."""


class OperationNotAllowed(StowageError):
    """The operation is not valid for the table or namespace in its current state."""


class SchemaMismatch(StowageError):
    """Source and target schemas are incompatible; ``column`` is the offending top-level column."""

    def __init__(self, path: tuple[str, ...], reason: str):
        super().__init__(f"Column {'.'.join(path)} {reason}")
        self.column = path[0]


class ConstraintViolation(StowageError):
    """One or more rows violate a table constraint, so the entire write was aborted."""


class ConcurrentModification(StowageError):
    """The write conflicts with a concurrent change to the table and should be retried."""


class EmptyTrainingSet(StowageError):
    """The model's training dataset is empty."""

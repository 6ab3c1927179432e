"""User-facing exceptions for problems with a job's input or configuration."""


class ParcelpaceError(Exception):
    """Base class for exceptions raised explicitly by this library."""


class TableError(ParcelpaceError):
    """Raised when a table is missing, incomplete, lacks a required column or can't be overwritten."""


class MalformedTimeError(ParcelpaceError):
    """Raised in strict mode when a timestamp cannot be parsed."""


class FitError(ParcelpaceError):
    """Raised when a model has no usable training data or fails to converge."""

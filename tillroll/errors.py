"""Exceptions that jobs report as user-facing error messages."""


class TillrollError(Exception):
    """Base class for all errors explicitly raised by the library."""


class SchemaError(TillrollError):
    """A source table is missing, or a required column is missing or has the wrong type."""


class SettingError(TillrollError):
    """An argument or session setting is invalid for the job."""


class MissingArtifactError(TillrollError):
    """A required mart, model or extract is missing because its upstream job has not run."""


class FitError(TillrollError):
    """A model has nothing to learn from, or its fit did not converge."""

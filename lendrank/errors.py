"""Exceptions that jobs report as a readable error message instead of a Spark stack trace."""


class LendrankError(Exception):
    """Base class for all exceptions explicitly raised by this package."""


class SettingsError(LendrankError):
    """A setting is unknown, missing or malformed."""


class MissingDataError(LendrankError):
    """A required table or export is missing or has no usable data."""


class SchemaError(LendrankError):
    """A table is missing a declared column, or the column has an incompatible type."""


class ModelError(LendrankError):
    """A model cannot be trained or loaded, or fails validation."""


class SizeLimitError(LendrankError):
    """Data that must fit in memory on a single node, such as a rule list or a model, is too large."""

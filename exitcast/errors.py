"""Exceptions and warnings for input validation and model fitting."""


class MissingColumnsError(ValueError):
    """The input is missing columns required by the models."""


class MalformedRecordsError(ValueError):
    """CSV records cannot be parsed unambiguously into columns."""


class MissingClassError(ValueError):
    """The training data contains fewer than two classes, so a classifier cannot be fit."""


class ConvergenceWarning(UserWarning):
    """A fit that was expected to converge reached its iteration limit."""

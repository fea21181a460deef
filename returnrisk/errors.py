"""User-actionable errors, which the CLI prints without a stack trace."""

from collections.abc import Iterable


class ReturnRiskError(Exception):
    """Base class of all errors raised by this library."""


class ConfigurationError(ReturnRiskError):
    """The Spark session is missing a setting required by the job."""


class SourceError(ReturnRiskError):
    """A file, table or saved model is missing, incomplete or of an unsupported type."""


class MissingColumnsError(SourceError, ValueError):
    """The input is missing required columns. The message lists all of them."""

    def __init__(self, input_name: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(
            f"{input_name} lacks required columns: {', '.join(self.missing)}"
        )


class TrainingDataError(ReturnRiskError, ValueError):
    """The training data cannot be used to fit a classifier."""

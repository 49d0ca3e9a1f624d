"""Exceptions raised by barmart jobs."""

from collections.abc import Mapping


class BarmartError(Exception):
    """Base class for non-retryable errors caused by a job's input."""


class MissingColumnError(BarmartError):
    """An input file is missing a column from its declared schema."""


class MissingTableError(BarmartError):
    """A required table has not been written by an upstream job."""


class BadRequestError(BarmartError):
    """A run request specifies tickers with no bars, or a period shorter than one day."""


class DuplicateBarError(BarmartError):
    """The fact table has duplicate (ticker, date) keys, making factor model returns ambiguous."""


class QualityError(BarmartError):
    """The quality gate failed. `failures` maps each failed check to its violation count."""

    def __init__(self, failures: Mapping[str, int]):
        self.failures = dict(failures)
        summary = ", ".join(
            f"{name} ({count} offending)" for name, count in failures.items()
        )
        super().__init__(f"quality gate failed: {summary}")

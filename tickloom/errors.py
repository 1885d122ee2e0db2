"""Exceptions raised when a job's input is invalid or missing."""

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when the input cannot be processed."""


class NoDataError(InputError):
    """Raised when the input contains no data to process."""


class MissingColumnsError(InputError):
    """Raised when a table or file is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str], available: Iterable[str]):
        self.missing = sorted(missing)
        self.available = sorted(available)
        super().__init__(
            f"{source} lacks the columns {self.missing}; available columns: {self.available}"
        )


def require_columns(
    source: str, available: Iterable[str], required: Iterable[str]
) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing."""
    available = list(available)
    missing = set(required) - set(available)
    if missing:
        raise MissingColumnsError(source, missing, available)

"""Exception types that callers can handle separately."""


class CrossfootError(Exception):
    """Base class for job failures caused by the input data or the store."""


class SchemaError(CrossfootError, ValueError):
    """A table is missing a required column, or its schema is incompatible with the target."""


class MissingTableError(CrossfootError, LookupError):
    """A stored table was read before any write to it had finished, or after it was dropped."""


class OccupiedFolderError(CrossfootError, FileExistsError):
    """An output was not written because overwriting its directory would delete unrelated files."""


class LoadError(CrossfootError, ValueError):
    """An input batch cannot be loaded. The stored tables are unchanged."""


class ResumeError(CrossfootError, ValueError):
    """A run cannot be resumed, because its finished stages rest on other settings or other data."""


class QualityGateError(CrossfootError, ValueError):
    """The percentage of invalid lines exceeds the threshold."""

    def __init__(self, invalid_pct: float, threshold_pct: float):
        super().__init__(
            f"{invalid_pct:.2f}% of the lines are invalid; the threshold is {threshold_pct}%"
        )
        self.invalid_pct = invalid_pct
        self.threshold_pct = threshold_pct

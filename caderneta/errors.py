"""Exception types that callers may want to handle separately."""


class FeedError(ValueError):
    """A feed is missing a declared column or contains a row that is rejected in strict mode."""


class MissingTableError(LookupError):
    """A job requires a stored table that has not been written yet."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same stored table first."""


class IncompleteErasureError(RuntimeError):
    """Directories written by an earlier run still contain personal data that should have been erased."""

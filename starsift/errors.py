"""Exceptions that callers are expected to handle separately."""


class ResultNotReadyError(RuntimeError):
    """Raised when a result is requested before the run that produces it has finished."""


class JobStoppedError(RuntimeError):
    """Raised when a job is stopped before all of its outputs are written."""


class SnapshotMismatchError(RuntimeError):
    """Raised when a snapshot's row count does not match its source."""

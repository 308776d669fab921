"""Exceptions that jobs raise for known failure conditions."""


class JobError(RuntimeError):
    """A job cannot continue; the message tells the operator what to fix."""


class NoActiveFormsError(JobError):
    """The registry has no active forms for a loader."""


class MissingKeyError(JobError):
    """Landed rows are missing a key required for staging."""


class NoLogFileError(JobError):
    """The log source contains no run log."""


class ConcurrentWriteError(JobError):
    """Another job modified a table that this job was about to write to."""


def format_error(error: Exception) -> str:
    """Format an exception for the run log and the nightly log."""
    return f"{type(error).__name__}: {error}"

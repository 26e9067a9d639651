"""Job exceptions that are reported with a user-facing message."""


class JobError(Exception):
    """A job failed for a reason that the user can fix."""


class InputError(JobError):
    """An input table is missing or does not match its declared schema."""


class OutputValidationError(JobError):
    """A job's output failed validation and was not committed."""


class CommitConflictError(JobError):
    """A concurrent writer committed to the same store first."""

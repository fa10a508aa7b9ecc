"""Exceptions that a job reports to its operator."""


class JobError(Exception):
    """Raised when a job cannot run or must not publish its results."""


class InputError(JobError):
    """Raised when an input is missing or lacks a required column."""


class RejectedRowsError(JobError):
    """Raised when rows fail validation in strict mode."""

"""Separate exception types, so that callers can retry load errors and escalate validation errors."""


class LoadError(RuntimeError):
    """Raised when a job cannot run because an input file is missing or an option is invalid."""


class ValidationError(ValueError):
    """Raised when the input exists but its columns or values violate the schema."""

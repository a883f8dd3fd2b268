"""Exceptions that abort a job. All are raised before anything is published."""


class LedgerError(Exception):
    """Base class for all errors raised by this library."""


class InvalidKeyError(LedgerError):
    """A unique key is null or duplicated."""


class SchemaError(LedgerError):
    """A table does not match its expected schema."""


class StaleChangeError(LedgerError):
    """A change's timestamp is at or before one already recorded in the history."""


class ConcurrentWriteError(LedgerError):
    """Another job published the table after this job read it."""

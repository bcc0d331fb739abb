"""Exceptions raised when a job's input or target does not meet its requirements."""


class CupelError(Exception):
    """Base class for the library's exceptions."""


class ConfigError(CupelError):
    """The configuration file or job arguments are invalid."""


class MissingColumnError(CupelError):
    """The input is missing a required column."""


class IncompatibleSchemaError(CupelError):
    """The incoming columns cannot be written to the table without data loss."""


class DuplicateKeyError(CupelError):
    """An upsert source has duplicate keys, so the result would be nondeterministic."""


class ReadOnlyTableError(CupelError):
    """The table is read-only because it was not created by this library."""


class TableBusyError(CupelError):
    """A run timed out waiting for another run to finish writing to the table."""


class RowCountError(CupelError):
    """A job's output row count does not match its input row count."""


class LeaseExpiredError(CupelError):
    """A run failed to renew its table lease in time, so another run may have acquired it."""

"""Exceptions raised when a load cannot guarantee a correct result."""


class LoadError(Exception):
    """Base class for all exceptions defined by this library."""


class InvalidArgument(LoadError, ValueError):
    """A job received an invalid argument or setting."""


class SchemaMismatch(LoadError):
    """A required column is missing or has the wrong type."""


class DuplicateKey(LoadError):
    """A key that must be unique occurs more than once."""


class CountMismatch(LoadError):
    """Rows were lost or duplicated between two steps of a job."""


class QualityFailure(LoadError):
    """A batch exceeded a data quality rule's failure threshold and was not published."""


class IncompleteErasure(LoadError):
    """Erased rows may still exist in orphaned files from an interrupted write."""


class WarehouseError(LoadError):
    """A warehouse read or write failed. The message contains no credentials."""

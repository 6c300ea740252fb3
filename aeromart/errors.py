"""Exceptions raised by aeromart jobs."""


class AeromartError(Exception):
    """Base class for all errors that the jobs raise explicitly."""


class InputError(AeromartError):
    """An input is missing, lacks a required column or contains an unparseable number."""


class ConstraintError(AeromartError):
    """Rows violate a key, not-null or size constraint of their table."""


class WarehouseError(AeromartError):
    """The warehouse tables are not in the state that the job requires."""


class ConvergenceError(AeromartError):
    """An iterative algorithm did not converge to the required tolerance."""

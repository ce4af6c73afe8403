"""Exceptions that jobs raise for expected failures."""


class AftercareError(Exception):
    """Base class for expected failures. The CLI prints these without a traceback."""


class DataCheckError(AftercareError):
    """The data failed a validation check that the job depends on."""


class LeakageError(DataCheckError):
    """A patient appears in more than one data split."""


class ConvergenceError(AftercareError):
    """A model fit did not converge within the iteration limit."""


class MissingArtifactError(AftercareError):
    """A model package or table expected from an upstream job is missing."""

"""Exceptions and warnings that callers are expected to handle."""


class MalformedLineError(ValueError):
    """An input line is malformed and the job is running in strict mode."""


class IncompleteOutputError(RuntimeError):
    """A stored table or model was only partially written and must not be used."""


class ModelNotFoundError(FileNotFoundError):
    """No model is stored under the requested name."""


class ReconciliationError(RuntimeError):
    """A profile does not account for every pair."""


class NotConvergedWarning(RuntimeWarning):
    """A fit reached its iteration limit without converging. The result is usable but may be suboptimal."""

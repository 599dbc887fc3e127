"""Exceptions that callers may want to handle separately."""


class InputError(ValueError):
    """Required input files or columns are missing. Not retryable."""


class LoadError(RuntimeError):
    """Some items could not be written to a keyed table or an external store."""

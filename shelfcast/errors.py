"""Errors that a job raises on purpose, each with a message for the person who runs it."""


class ShelfcastError(Exception):
    """Base of the errors below."""


class InputError(ShelfcastError):
    """An input is absent, or lacks a declared column or type."""


class EmptySplitError(ShelfcastError):
    """There are no rows to fit or to validate a model on."""


class SettingsError(ShelfcastError):
    """The settings of a job or of its session cannot work."""


class ConcurrentWriteError(ShelfcastError):
    """Another run published the same result first."""

"""Exceptions for user-actionable job failures."""


class MailsiftError(Exception):
    """Base class for errors raised explicitly by this package."""


class InputError(MailsiftError):
    """An input is missing or was specified with conflicting options."""


class TrainingDataError(MailsiftError):
    """A model cannot be fitted to the training data, usually because a class is missing."""


class ModelError(MailsiftError):
    """A saved model is missing, unreadable or of the wrong type."""


class OutputExistsError(MailsiftError):
    """An output already exists and must not be overwritten."""


class UnknownTermError(MailsiftError):
    """Strict classification encountered an out-of-vocabulary term."""

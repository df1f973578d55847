"""Exceptions that fail a job to prevent incorrect or partial results."""


class InputError(ValueError):
    """The input data or rules are invalid."""


class MissingInputError(InputError):
    """A yearly file or one of its required columns is missing."""


class InvalidMonthError(InputError):
    """A sale has an unparseable month in strict mode."""


class RulesMismatchError(InputError):
    """A stored table was built with rules that differ from the current run's."""


class IncompleteWriteError(RuntimeError):
    """A table write was interrupted and must be completed before the table is read."""


class CapacityError(RuntimeError):
    """The input exceeds a session size limit. The message names the setting to increase."""

"""Exceptions for errors that callers can handle."""


class StopgridError(Exception):
    """Base class for stopgrid exceptions."""


class FeedError(StopgridError):
    """A feed is missing a file or column, has a malformed record, or is not the feed that a job expects."""


class InsufficientDataError(StopgridError):
    """The timetable covers too few dates for the requested evaluation."""


class OutputNotPublishedError(StopgridError):
    """A required upstream job has not published its output yet."""


class ReferentialIntegrityError(StopgridError):
    """The stored data model contains orphan rows that reference a missing parent row."""

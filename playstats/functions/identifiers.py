"""Validation and normalisation of the identifiers in an event."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID is 8-4-4-4-12 hex digits. \A and \z, unlike ^ and $, reject a trailing newline.
LOWER_CASE_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
ANY_CASE_UUID = "(?i)" + LOWER_CASE_UUID


def is_uuid(text: Column) -> Column:
    """Return whether the entire string is a UUID, ignoring case. Returns false for null."""
    return text.isNotNull() & text.rlike(ANY_CASE_UUID)


def lower_case_uuid(text: Column) -> Column:
    """Return the string if it is a lower-case UUID, otherwise null."""
    return F.when(text.rlike(LOWER_CASE_UUID), text)


def canonical_uuid(text: Column) -> Column:
    """Normalise a UUID to lower case. Returns null if the string is not a valid UUID."""
    return F.when(text.rlike(ANY_CASE_UUID), F.lower(text))


def track_number(text: Column) -> Column:
    """Parse a string of ASCII digits as an int. Returns null on overflow or for input like ``3/12``, ``-1``, `` 7``."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))

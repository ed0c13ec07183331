"""Event-time texts as instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two days as elapsed time, in microseconds: the window length of the ready comments.
TWO_DAYS_US = 48 * 3600 * 1_000_000


def instant_micros(text: Column) -> Column:
    """Microseconds since the epoch of an ISO-8601 text with an offset; null if unparseable.

    Texts carry ``Z`` or an explicit offset, so the session time zone plays no part, and
    windows measured in microseconds are exact elapsed time across clock changes.
    """
    dated = F.when(text.rlike(r"^\s*\d{4,6}-\d{1,2}-\d{1,2}"), text)  # a bare year or clock time is no instant
    return F.unix_micros(dated.try_cast("timestamp"))

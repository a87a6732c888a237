"""Dates and times that never raise on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_date(text: Column) -> Column:
    """Catalogue date text to a date.

    ``YYYY-MM-DD`` gives that day, ``YYYY-MM`` the first of the month and ``YYYY``
    January 1.  Empty, impossible (``2020-02-30``) or other text gives NULL.
    """
    full = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text)
    month = F.when(text.rlike(r"^\d{4}-\d{2}$"), F.concat(text, F.lit("-01")))
    year = F.when(text.rlike(r"^\d{4}$"), F.concat(text, F.lit("-01-01")))
    return F.try_to_date(F.coalesce(full, month, year), "yyyy-MM-dd")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def instant(text: str) -> Column:
    """A literal instant from ISO-8601 text with a zone designator."""
    return F.lit(text).cast("timestamp")

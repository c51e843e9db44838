"""Parsing of the text dates that the raw feeds carry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts per feed, tried in this order; the first that parses wins.
INVENTORY_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
SHIPMENT_DATE_FORMATS = ("d-MMM-yy", "M/d/yyyy", "yyyy-MM-dd")
PROCUREMENT_DATE_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd")


def parse_date(col: Column | str, formats: tuple[str, ...]) -> Column:
    """Date of the first layout that parses the text; NULL when none does.

    ``try_to_date`` keeps junk such as ``N/A`` or ``2024-02-30`` as NULL instead
    of failing the job under ANSI mode.  Two-digit years read as 2000-2099.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.when(_may_fit(c, fmt), F.try_to_date(c, fmt)) for fmt in formats])


def _may_fit(text: Column, layout: str) -> Column:
    """False for a text that lacks the layout's separator or month name: a failed parse costs far more than this look."""
    separated = F.contains(text, F.lit("/" if "/" in layout else "-"))
    return separated & text.rlike("[A-Za-z]") if "MMM" in layout else separated


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    c = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(c).cast("long") * F.lit(86400))


def month_start(day: Column | str) -> Column:
    """First day of the date's month, as a date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def date_key(day: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    c = F.col(day) if isinstance(day, str) else day
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def utc_timestamp(moment: dt.datetime) -> Column:
    """A moment as a timestamp literal; a naive one is UTC, whatever the host's time zone."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))

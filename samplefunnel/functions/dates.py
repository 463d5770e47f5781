"""Lenient parsing of the tracker's raw date texts, and day-first display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from samplefunnel.functions.text import col_, strip_ws

# The four tracker columns that hold dates as raw text.
DATE_COLUMNS = ("request_date", "invoice_date", "dispatch_date", "delivery_date")

# Day serials count from this day (the spreadsheet epoch); the largest
# serial accepted is 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
MAX_SERIAL = 2958465

DISPLAY_FORMAT = "dd/MM/yyyy"


def to_day(c: str | Column) -> Column:
    """Parse one raw date text to a calendar day; anything unparsable is null.

    Accepted, after trimming: ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd``
    (year first), ``dd/MM/yyyy`` (day first), and digits only (a day count
    from 1899-12-30). Impossible dates such as 31/02/2025 are null, never
    rolled over; the time of day is dropped.
    """
    s = strip_ws(col_(c))
    serial = F.regexp_replace(s, r"^0+(?=\d)", "").try_cast("int")
    return (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
               F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "dd/MM/yyyy"))
        .when(s.rlike(r"^\d+$") & (serial <= MAX_SERIAL),
              F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial))
    )


def display_date(c: str | Column) -> Column:
    """A day as ``dd/MM/yyyy`` text, null for a null day."""
    return F.date_format(col_(c), DISPLAY_FORMAT)

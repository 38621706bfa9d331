"""Date parsing for the registry's text dates.

Dates arrive as ``DD-MM-YYYY`` text, sometimes without leading zeros, and in
the enrolment export also as ``DD/MM/YYYY`` or ISO ``YYYY-MM-DD``.  Each form
is recognised by a regular expression before ``try_to_date``, so that text
the pattern letters would half-accept (a five-digit year, say) stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_DASH = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
DAY_FIRST_SLASH = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c) -> Column:
    """``D-M-YYYY`` with one or two digit day and month; anything else null."""
    col = _col(c)
    return F.when(col.rlike(DAY_FIRST_DASH), F.try_to_date(col, "d-M-yyyy"))


def _fail_when_null(parsed: Column, raw: Column, what: str) -> Column:
    message = F.concat(F.lit(f"invalid {what}: "), F.coalesce(raw, F.lit("NULL")))
    return F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_day_first_strict(c) -> Column:
    """As :func:`parse_day_first`, but a value that does not parse fails the job."""
    col = _col(c)
    return _fail_when_null(parse_day_first(col), col, "date")


def parse_mixed(c, dayfirst: bool = True) -> Column:
    """Dates in ``D-M-YYYY``, ``DD/MM/YYYY`` (day first by default) or ``YYYY-MM-DD``."""
    col = _col(c)
    dash, slash = ("d-M-yyyy", "d/M/yyyy") if dayfirst else ("M-d-yyyy", "M/d/yyyy")
    return F.coalesce(
        F.when(col.rlike(DAY_FIRST_DASH), F.try_to_date(col, dash)),
        F.when(col.rlike(DAY_FIRST_SLASH), F.try_to_date(col, slash)),
        F.when(col.rlike(ISO_DASH), F.try_to_date(col, "yyyy-M-d")),
    )


def parse_mixed_strict(c, dayfirst: bool = True) -> Column:
    """As :func:`parse_mixed`, failing the job on a value no form reads."""
    col = _col(c)
    return _fail_when_null(parse_mixed(col, dayfirst), col, "date")


def weekday_name(c) -> Column:
    """English full weekday name (``Monday``)."""
    return F.date_format(_col(c), "EEEE")


def weekday_order(c) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def year_month(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def calendar_parts(df, date_col: str = "date"):
    """Year, month number and name, year-month, weekday name and order."""
    d = F.col(date_col)
    return df.select(
        "*",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        year_month(d).alias("year_month"),
        weekday_name(d).alias("weekday"),
        weekday_order(d).alias("weekday_order"),
    )

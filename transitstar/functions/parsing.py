"""Lenient readers of raw text columns.

Every landed value is text. These expressions turn it into typed values the
way the silver layer does: anything that does not match the expected shape
becomes NULL instead of failing the job, so one bad line never stops a load.
They are plain Spark expressions (regular expressions, ``try_cast`` and date
functions), so they stay inside whole-stage code generation and do not depend
on the session's ANSI or time-zone settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; ``\z`` is the true end of input (``$`` would also
# accept a trailing line break).
INT_TEXT = r"^\s*([+-]?\d+)(?:\.\d*)?\s*\z"
FRACTION_TEXT = r"^\s*[+-]?\.\d+\s*\z"
DATE_TEXT = r"^\d{2}/\d{2}/(?!0000)\d{4}\z"
CLOCK_TEXT = r"^(?:[01]\d|2[0-3]):[0-5]\d\z"
DECIMAL_TEXT = r"^\d+(?:[,.]\d+)?\z"
RUN_ID_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Text to a 32-bit integer, or NULL.

    Surrounding white space is ignored; the text must be an optional sign,
    digits and an optional ``.`` fraction, with at least one digit. The
    fraction is truncated toward zero. Values outside the int range are NULL.
    ``'007'`` and ``'+7'`` give 7, ``'1.9'`` gives 1, ``'.5'`` gives 0,
    ``'1,5'``, ``'1e2'`` and ``''`` give NULL.
    """
    c = _col(c)
    # A text without digits before the point is rare, so nearly every row costs one match.
    return F.coalesce(F.regexp_extract(c, INT_TEXT, 1).try_cast("int"), F.when(c.rlike(FRACTION_TEXT), F.lit(0)))


def trip_date_key(c: Column | str) -> Column:
    """A raw ``dd/MM/yyyy`` text straight to its ``yyyyMMdd`` key, or NULL.

    The text must be exactly two-digit day, month and four-digit year and
    name a real day of the proleptic Gregorian calendar (see :func:`trip_date`).
    """
    c = _col(c)
    digits = F.concat(F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return F.when(trip_date(c).isNotNull(), digits.try_cast("int"))


def trip_date(c: Column | str) -> Column:
    """A ``dd/MM/yyyy`` text to a date; NULL unless exactly that shape and a real day.

    Spark copies an expression into every filter on its result, so this one
    names each of its parts once: copies of it stay cheap.
    """
    c = _col(c)
    iso = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return F.when(c.rlike(DATE_TEXT), iso.try_cast("date"))


def date_key(c: Column | str) -> Column:
    """A date to its ``yyyyMMdd`` integer key (NULL stays NULL)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` integer key of a real day back to its date."""
    iso = F.regexp_replace(F.lpad(_col(c).cast("string"), 8, "0"), r"^(\d{4})(\d{2})(\d{2})\z", "$1-$2-$3")
    return iso.try_cast("date")


def month_key(c: Column | str) -> Column:
    """``yyyyMMdd`` key to ``yyyyMM`` (integer division, NULL stays NULL)."""
    return (_col(c) / 100).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday of a date, Monday 1 to Sunday 7."""
    return F.weekday(_col(d)) + 1


def clock_minutes(c: Column | str) -> Column:
    """An ``HH:mm`` clock text (hour 00-23, minute 00-59) to minutes after midnight."""
    c = _col(c)
    return F.when(
        c.rlike(CLOCK_TEXT),
        F.substring(c, 1, 2).try_cast("int") * 60 + F.substring(c, 4, 2).try_cast("int"),
    )


def decimal_number(c: Column | str) -> Column:
    """Digits with an optional ``,`` or ``.`` fraction (``12,45``) to a double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.regexp_replace(c, ",", ".").try_cast("double"))


def is_run_id_shape(c: Column | str) -> Column:
    """True when the text has the ``yyyy-MM-ddTHH-mm-ssZ`` shape (it may still be impossible)."""
    return F.coalesce(_col(c).rlike(RUN_ID_TEXT), F.lit(False))


def run_ts(c: Column | str) -> Column:
    """The UTC instant a run id names, or NULL for malformed or impossible ids.

    Built from the id's digits with ``try_make_timestamp`` in UTC, so the
    session time zone plays no part. Second 60, which Spark would roll into
    the next minute, is rejected.
    """
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
    )
    return F.when(is_run_id_shape(c) & (part(18, 2) < 60) & (part(15, 2) < 60), ts)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))

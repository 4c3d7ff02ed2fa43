"""Scalar column expressions.

Everything here returns a ``Column`` so that it stays inside whole-stage code
generation; there is no Python code per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Short English month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def to_number(text: Column) -> Column:
    """Trimmed text that is a plain decimal number as double, anything else null.

    Blanks, ``NA``, ``--`` and decimal commas all become null.
    """
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double"))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, ties to even on the scaled value."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def exact_sum(x: Column) -> Column:
    """Sum of numbers with at most three decimals, the same in every order of rows; null without values.

    Numbers of 10^15 and more are left out.
    """
    return F.sum(x.try_cast("decimal(18,3)")).cast("double")


def exact_mean(x: Column) -> Column:
    """Mean of numbers with at most three decimals, from their :func:`exact_sum`."""
    values = F.count(x.try_cast("decimal(18,3)"))
    return exact_sum(x) / F.when(values > 0, values)


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round half away from zero (the rounding of a decimal column on load)."""
    return F.round(x, digits)


def round_half_up_int(x: Column) -> Column:
    """Round to a whole number with x.5 going up (also for negative x)."""
    return F.floor(x + F.lit(0.5)).cast("bigint")


def clip_lower(x: Column, low: float = 0.0) -> Column:
    """Values below ``low`` become ``low``; null stays null."""
    return F.when(x < F.lit(low), F.lit(low)).otherwise(x)


def month_index(d: Column) -> Column:
    """Months since year 0 of a date: consecutive months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


def month_name(month: Column) -> Column:
    """'Jan'..'Dec' for a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month.cast("int"))


def strict_dmy_date(text: Column) -> Column:
    """Parse ``dd/mm/yyyy`` (exactly two-digit day and month, four-digit year).

    Anything else, including impossible dates such as 31/02, gives null.  The
    fields are cut and checked as integers, which is much cheaper per row
    than a pattern-based parser.
    """
    day = F.substring(text, 1, 2).try_cast("int")
    month = F.substring(text, 4, 2).try_cast("int")
    year = F.substring(text, 7, 4).try_cast("int")
    return valid_date(year, month, day, text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"))


def valid_date(year: Column, month: Column, day: Column, shape_ok: Column) -> Column:
    """``make_date(year, month, day)`` where that is a real calendar date, else null."""
    ok = (
        shape_ok
        & (year >= 1)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1)))))
    )
    return F.when(ok, F.make_date(year, month, day))


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*value/period."""
    angle = F.lit(2.0 * math.pi) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def clean_site_name(raw: Column) -> Column:
    """Normalise a site-list name to the form used by station names.

    Whitespace plus 'AWS' is removed before ')' or at the end, any remaining
    word 'AWS' is removed, '/' becomes '_' and whitespace runs become one space.
    """
    s = F.regexp_replace(raw, r"\s+AWS(?=\)|$)", "")
    s = F.regexp_replace(s, r"\bAWS\b", "")
    s = F.regexp_replace(s, "/", "_")
    return F.regexp_replace(s, r"\s+", " ")


def normalize_key(name: Column) -> Column:
    """Lower-case with whitespace runs as '_' (station directory form)."""
    return F.regexp_replace(F.lower(name), r"\s+", "_")

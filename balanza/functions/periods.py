"""Column expressions for filing periods.

A period is the integer ``YYYYPP`` where ``PP`` is the calendar quarter
(01 = March ... 04 = December).  All helpers are native Spark expressions so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from balanza.config import FISCAL_QUARTERS, QUARTER_MONTH_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(c: Column | str) -> Column:
    return F.floor(_col(c) / 100).cast("int")


def period_quarter(c: Column | str) -> Column:
    return (_col(c) % 100).cast("int")


def period_index(c: Column | str) -> Column:
    """Dense quarter number, so that consecutive quarters differ by one."""
    return period_year(c) * 4 + period_quarter(c) - 1


def index_period(t: Column | str) -> Column:
    t = _col(t)
    return (F.floor(t / 4) * 100 + t % 4 + 1).cast("int")


def parse_period(c: Column | str) -> Column:
    """``'2025-1'`` -> ``202501``; anything else is NULL."""
    c = F.trim(_col(c).cast("string"))
    ok = c.rlike(r"^[0-9]{4}-[1-4]$")
    value = F.substring(c, 1, 4).try_cast("int") * 100 + F.substring(c, 6, 1).try_cast("int")
    return F.when(ok, value).cast("int")


def format_period(c: Column | str) -> Column:
    """``202501`` -> ``'2025-1'``."""
    c = _col(c)
    return F.format_string("%d-%d", period_year(c), period_quarter(c))


def is_valid_period(c: Column | str, first_year: int, last_year: int) -> Column:
    """Six digits, quarter 1-4 and a year within ``[first_year, last_year]``."""
    c = _col(c)
    q = period_quarter(c)
    y = period_year(c)
    return c.between(100000, 999999) & q.between(1, 4) & y.between(first_year, last_year)


def fiscal_quarter(c: Column | str) -> Column:
    """Quarter of a July-to-June fiscal year: September is Q1, June is Q4."""
    return F.element_at(F.array(*[F.lit(x) for x in FISCAL_QUARTERS]), period_quarter(c))


def period_date(c: Column | str) -> Column:
    """First day of the quarter's closing month."""
    return F.make_date(period_year(c), period_quarter(c) * 3, F.lit(1))


def period_label(c: Column | str) -> Column:
    """``202501`` -> ``'Marzo 2025'``."""
    months = F.array(*[F.lit(m) for m in QUARTER_MONTH_NAMES])
    return F.concat_ws(" ", F.element_at(months, period_quarter(c)), period_year(c).cast("string"))


def fiscal_span_label(c: Column | str) -> Column:
    """``202501`` -> ``'JULIO/24 - MARZO/25, EN MILES DE PESOS'``.

    The fiscal year starts in July of the previous calendar year for March and
    June, and in July of the same year for September and December.
    """
    c = _col(c)
    y = period_year(c)
    q = period_quarter(c)
    start = F.when(q <= 2, y - 1).otherwise(y)
    months = F.array(*[F.lit(m.upper()) for m in QUARTER_MONTH_NAMES])
    return F.format_string(
        "JULIO/%02d - %s/%02d, EN MILES DE PESOS", start % 100, F.element_at(months, q), y % 100
    )


def pad_company(c: Column | str) -> Column:
    """Left-pad a company code with zeros to four characters, never truncating."""
    c = F.trim(_col(c).cast("string"))
    return F.when(F.length(c) >= 4, c).otherwise(F.lpad(c, 4, "0"))


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(_col(c), F.lit(""))


def company_number(c: Column | str) -> Column:
    """The integer value of a text company code (NULL when it is not a number)."""
    return F.trim(_col(c).cast("string")).try_cast("bigint")

"""Ratio, growth, rounding and locale-number expressions.

Division never raises: every quotient goes through ``try_divide`` so that a
zero denominator yields NULL whatever the session's ANSI setting, and the
guards below then decide between NULL and 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double half away from zero; ``+ 0.0`` turns ``-0.0`` into ``0.0``."""
    c = _col(c).cast("double")
    scale = float(10 ** places)
    return F.signum(c) * F.floor(F.abs(c) * scale + 0.5) / scale + 0.0


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in doubles, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent(
    num: Column | str,
    den: Column | str,
    guard: str = "null",
    places: int | None = None,
    scale_first: bool = False,
) -> Column:
    """``num / den * 100`` under a guard.

    ``guard`` is ``'null'`` (NULL when the denominator is 0), ``'zero'`` (0 when
    it is 0) or ``'positive'`` (0 unless it is greater than 0).  With
    ``scale_first`` the product ``num * 100`` is divided instead, which is how
    shares are stated.
    """
    num, den = _col(num), _col(den)
    if scale_first:
        value = F.try_divide(num.cast("double") * 100.0, den.cast("double"))
    else:
        value = ratio(num, den) * 100.0
    if places is not None:
        value = round_half_away(value, places)
    if guard == "null":
        return F.when(den != 0, value)
    if guard == "zero":
        return F.when(den == 0, F.lit(0.0)).otherwise(value)
    if guard == "positive":
        return F.when(den > 0, value).otherwise(F.lit(0.0))
    raise ValueError(f"unknown guard {guard!r}")


def growth(current: Column | str, prior: Column | str, guard: str = "zero", places: int | None = None) -> Column:
    """``(current / prior - 1) * 100``.

    Detail rows use ``guard='zero'`` (0 when prior is 0); totals use
    ``guard='positive'`` (0 unless prior is greater than 0).
    """
    current, prior = _col(current), _col(prior)
    value = (ratio(current, prior) - 1.0) * 100.0
    if places is not None:
        value = round_half_away(value, places)
    if guard == "zero":
        return F.when(prior == 0, F.lit(0.0)).otherwise(value)
    if guard == "positive":
        return F.when(prior > 0, value).otherwise(F.lit(0.0))
    if guard == "null":
        return F.when(prior != 0, value)
    raise ValueError(f"unknown guard {guard!r}")


def parse_decimal_comma(c: Column | str) -> Column:
    """``'1.234,56'`` or ``'1234,56'`` -> 1234.56; NULL when it does not parse.

    The comma is the decimal separator, so every dot is a thousands separator.
    """
    c = F.trim(_col(c).cast("string"))
    plain = F.regexp_replace(F.regexp_replace(c, r"\.", ""), ",", ".")
    return plain.try_cast("double")


def format_decimal_comma(c: Column | str) -> Column:
    """Print a number with a decimal comma and no thousands separator."""
    text = _col(c).cast("decimal(38,10)").cast("string")
    text = F.when(text.contains("."), F.regexp_replace(text, r"0+$", "")).otherwise(text)
    text = F.regexp_replace(text, r"\.$", "")
    return F.translate(text, ".", ",")


def thousands(c: Column | str) -> Column:
    """Amounts shown in thousands of pesos, rounded half away from zero."""
    return round_half_away(_col(c).cast("double") / 1000.0, 0).cast("bigint")

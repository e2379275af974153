"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: str | Column) -> Column:
    """Monday on or before the date of ``c`` (a date or a timestamp without zone)."""
    return F.trunc(F.to_date(col(c)), "week")


def whole_weeks(later: str | Column, earlier: str | Column) -> Column:
    """Whole weeks from ``earlier`` to ``later``, rounded down; null if either is null."""
    return F.floor(F.datediff(col(later), col(earlier)) / F.lit(7)).cast("int")


def clamp(c: str | Column, lo: int, hi: int) -> Column:
    """Bounds ``c`` to ``[lo, hi]`` and keeps nulls null (``greatest`` alone would skip them)."""
    c = col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi))).cast("int")


def hour_start(c: str | Column) -> Column:
    """A timestamp without zone cut down to its whole hour, computed without any time zone."""
    c = col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` for zone-free timestamps."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def count_ratio_half_up(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` for non-negative counts, rounded half-up to ``places`` decimals.

    The rounding is done on the exact fraction with integer arithmetic, so a
    fraction that lies exactly on a half rounds up even where its nearest
    double lies just below it.
    """
    scale = 10**places
    num, den = col(num).cast("long"), col(den).cast("long")
    rounded = F.call_function("div", num * F.lit(2 * scale) + den, den * F.lit(2))
    return F.when(den > 0, rounded.cast("double") / F.lit(float(scale)))


def money_ratio_half_up(money: str | Column, count: str | Column, places: int = 2) -> Column:
    """An exact decimal sum of money divided by a count, rounded half-up (away from zero) to ``places``.

    The sum is taken in cents as a whole number, so the rounding is decided on
    the exact fraction, never on a nearby double.
    """
    if places < 2:
        raise ValueError("money keeps at least cents")
    cents = (col(money) * F.lit(100)).cast("long")
    count = col(count).cast("long")
    scaled = F.abs(cents) * F.lit(10 ** (places - 2))
    rounded = F.call_function("div", scaled * F.lit(2) + count, count * F.lit(2))
    signed = F.when(cents < 0, -rounded).otherwise(rounded)
    return F.when(count > 0, signed.cast("double") / F.lit(float(10**places)))


def erfc(x: str | Column) -> Column:
    """Complementary error function, evaluated on the JVM by the math library bundled with Spark.

    Null in, null out. Neither Spark SQL nor the DataFrame API has ``erfc``.
    """
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        col(x).cast("double"),
    ).cast("double")


def chi2_one_df_p_value(statistic: str | Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return erfc(F.sqrt(col(statistic) / F.lit(2.0)))


def yates_chi2(a: str | Column, b: str | Column, c: str | Column, d: str | Column) -> Column:
    """Chi-square statistic of the 2x2 table [[a, b], [c, d]] with Yates' correction.

    Null when any row or column margin is 0. Counts are taken as doubles so
    the products of large margins cannot overflow.
    """
    a, b, c, d = (col(v).cast("double") for v in (a, b, c, d))
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    corrected = F.greatest(F.abs(a * d - b * c) - n / F.lit(2.0), F.lit(0.0))
    return F.when(margins > 0, n * corrected * corrected / margins)


def even_split_chi2(x: str | Column, y: str | Column) -> Column:
    """Chi-square statistic of two counts against a 50/50 split, without correction."""
    x, y = col(x).cast("double"), col(y).cast("double")
    return F.try_divide((x - y) * (x - y), x + y)


def relative_change(new: str | Column, base: str | Column) -> Column:
    """``new / base - 1``; null when ``base`` is 0 or null."""
    base = col(base)
    return F.when(base != 0, col(new) / base - F.lit(1.0))


def _decimal_text(c: Column, places: int) -> Column:
    """Fixed-point text of a decimal, half-up, no thousands separators."""
    return F.round(c, places).cast(f"decimal(38,{places})").cast("string")


def percent_text(c: str | Column, places: int = 2) -> Column:
    """``0.1175`` as ``11.75%``: 100 times the value, half-up on its decimal value."""
    dec = col(c).try_cast("decimal(38,12)") * F.lit(100)
    return F.concat(_decimal_text(dec, places), F.lit("%"))


def fixed_text(c: str | Column, places: int) -> Column:
    """A number as text with ``places`` decimals, half-up on its decimal value."""
    return _decimal_text(col(c).try_cast("decimal(38,12)"), places)


SQRT2 = math.sqrt(2.0)

"""Column expressions shared by the jobs.

Everything here builds a `Column` from built-in functions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_window(c: str | Column, start: datetime, end: datetime) -> Column:
    """True when the instant lies between two inclusive bounds."""
    return _col(c).between(F.lit(start), F.lit(end))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def month_start(c: str | Column) -> Column:
    """First day of the UTC calendar month of an instant, as a date."""
    return F.trunc(utc_date(c), "month")


def frequency_band(count: str | Column, edges: Sequence[int] = (2, 5, 9, 14, 20)) -> Column:
    """Label an impression count with its band: 01-02, 03-05, ... else 21+.

    Bands run from one past the previous edge to the edge; zero, negative and
    NULL counts fall in the open band, as do counts above the last edge.
    """
    c = _col(count)
    expr = None
    lo = 1
    for hi in edges:
        label = f"{lo:02d}-{hi:02d}"
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lo = hi + 1
    return expr.otherwise(F.lit(f"{lo}+"))


def is_retargeting(audience: str | Column) -> Column:
    """An audience is retargeting when its name contains that word, as stored."""
    return F.coalesce(_col(audience).contains("retargeting"), F.lit(False))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL, never infinity."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to `digits` decimals the way NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round to `digits` decimals with halves away from zero, as SQL ROUND does."""
    return F.round(_col(c), digits)


def clipped_logit(p: str | Column, eps: float = 1e-6) -> Column:
    """ln(q / (1 - q)) with q = p clipped to [eps, 1 - eps]; NULL stays NULL."""
    c = _col(p)
    q = F.least(F.greatest(c, F.lit(eps)), F.lit(1.0 - eps))
    return F.when(c.isNotNull(), F.log(q / (F.lit(1.0) - q)))


def erfc(x: str | Column, terms: int = 120) -> Column:
    """Complementary error function of a non-negative argument, as a column.

    Below 2 it is 1 - erf(x), with erf(x) = 2/sqrt(pi) * exp(-x^2) * sum_k x^(2k+1) 2^k / (1*3*...*(2k+1)). Above,
    where that difference would lose the small result, it is exp(-x^2) / sqrt(pi) / (x + 1/2 / (x + 2/2 / (x + ...))).
    """
    size = F.abs(_col(x))
    c = F.least(size, F.lit(2.0))
    two_x2 = F.lit(2.0) * c * c
    acc = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.struct(c.alias("t"), c.alias("s")),
        lambda a, k: F.struct(
            (a["t"] * two_x2 / (F.lit(2.0) * k + F.lit(1.0))).alias("t"),
            (a["s"] + a["t"] * two_x2 / (F.lit(2.0) * k + F.lit(1.0))).alias("s"),
        ),
        lambda a: a["s"],
    )
    erf = F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-c * c) * acc
    far = F.greatest(size, F.lit(2.0))
    fraction = F.aggregate(F.sequence(F.lit(terms), F.lit(1)), far, lambda f, k: far + k / F.lit(2.0) / f)
    tail = F.exp(-far * far) / F.lit(math.sqrt(math.pi)) / fraction
    return F.when(_col(x).isNotNull(), F.when(size < 2, F.lit(1.0) - erf).otherwise(tail))


def md5_unsigned_prefix(text: Column, hex_digits: int = 8) -> Column:
    """The first hex digits of the lower-case MD5 of `text`, read as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, hex_digits), 16, 10).cast("long")


def exact_amount(column: str) -> Column:
    """An amount as a decimal, so that sums don't depend on the order of rows; NaN and infinity count as missing."""
    return F.col(column).try_cast("decimal(28,18)")

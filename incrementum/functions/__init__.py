"""Column expressions shared by the jobs. All run inside the JVM."""

from incrementum.functions.columns import (
    clipped_logit,
    erfc,
    exact_amount,
    frequency_band,
    in_window,
    is_retargeting,
    md5_unsigned_prefix,
    month_start,
    ratio,
    round_half_even,
    round_half_up,
    utc_date,
)

__all__ = [
    "clipped_logit",
    "erfc",
    "exact_amount",
    "frequency_band",
    "in_window",
    "is_retargeting",
    "md5_unsigned_prefix",
    "month_start",
    "ratio",
    "round_half_even",
    "round_half_up",
    "utc_date",
]

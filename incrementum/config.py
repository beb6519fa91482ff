"""Study parameters.

Every constant of the measurement method lives in one frozen object so a job can
be re-run for another quarter, market or caliper without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

SEGMENT = ("channel", "audience_type", "country")
"""A segment is where an impression ran: channel, audience and market."""

PAIR_KEY = ("treated_user_id", "channel", "audience_type", "country")


def utc(text: str) -> datetime:
    """Parse 'YYYY-MM-DD[ HH:MM:SS]' as a UTC instant."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


@dataclass(frozen=True)
class Study:
    """Parameters of one incrementality study.

    The analysis window holds inclusive instants on event time. The default end
    is midnight at the start of 30 September, as the original queries wrote it;
    pass the end of the day to include that day.
    """

    window_start: datetime = field(default_factory=lambda: utc("2025-07-01 00:00:00"))
    window_end: datetime = field(default_factory=lambda: utc("2025-09-30 00:00:00"))
    attribution_days: int = 7
    # Upper edges of the frequency bands 01-02, 03-05, 06-09, 10-14 and 15-20;
    # anything else is 21+.
    band_edges: tuple[int, ...] = (2, 5, 9, 14, 20)
    # Loyalty tiers counted as high loyalty in the intent profile.
    high_loyalty: tuple[str, ...] = ("gold", "platinum")
    # Logistic regression: inverse regularisation strength and solver limits.
    inverse_reg: float = 1.0
    max_iter: int = 500
    tol: float = 1e-10
    prob_clip: float = 1e-6
    # Matching: caliper on the logit scale and the minimum rows per arm.
    caliper: float = 0.01
    min_per_arm: int = 10
    windowed_caliper: float = 0.10
    windowed_radius: int = 3
    sample_n: int = 2500
    sample_seed: int = 42
    shards: int = 8
    # Balance limit on |SMD| and significance level, both strict.
    balance_limit: float = 0.1
    alpha: float = 0.05
    hist_bins: int = 40
    aov: float = 300.0
    scale_cap: float = 1.8
    frequency_cap: int = 9
    holdout_country: str = "FR"
    holdout_quarter: str = "2025Q3"
    holdout_share: float = 0.10
    drift_limit_pp: float = 5.0
    reference_creative: str = "studio"

    def with_(self, **changes) -> "Study":
        return replace(self, **changes)


DEFAULT = Study()

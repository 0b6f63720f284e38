"""Business parameters shared by every operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Params:
    """Thresholds and clocks of the analytical model.

    ``as_of`` plays the role of "today": it drives activity flags, calendar
    offsets and the last complete month of cohort retention. ``None`` means the
    session's current date.
    """

    as_of: dt.date | None = None
    active_window_days: int = 180
    customer_high_value: float = 500.0
    customer_medium_value: float = 100.0
    rating_promoter: float = 4.5
    rating_neutral: float = 3.0
    churned_days: int = 90
    at_risk_days: int = 60
    cooling_days: int = 30
    churn_low_value: float = 100.0
    clv_horizon_days: int = 365
    tier_platinum: float = 10000.0
    tier_gold: float = 1000.0
    tier_silver: float = 100.0
    basket_min_pair_count: int = 5
    incremental_lookback_days: int = 3

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)


DEFAULT_AS_OF = dt.date(2018, 11, 1)

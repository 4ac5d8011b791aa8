"""Column expressions shared by the operators and jobs."""

from fornada.functions.calendar import WEEKDAY_LABELS, weekday_label
from fornada.functions.money import (
    CREDIT_SURCHARGE_RATE,
    PLATFORM_COMMISSION_RATE,
    credit_surcharge,
    exact_sum,
    money_total,
    platform_commission,
    round_half_even,
    safe_ratio,
)
from fornada.functions.times import (
    LOCAL_ZONE,
    hour_start,
    hours_between,
    month_start,
    parse_day,
    parse_day_first,
    parse_year_first,
    rezone,
    try_parse_day_first,
    utc_iso_to_local,
)

__all__ = [
    "CREDIT_SURCHARGE_RATE",
    "LOCAL_ZONE",
    "PLATFORM_COMMISSION_RATE",
    "WEEKDAY_LABELS",
    "credit_surcharge",
    "exact_sum",
    "hour_start",
    "hours_between",
    "money_total",
    "month_start",
    "parse_day",
    "parse_day_first",
    "parse_year_first",
    "platform_commission",
    "rezone",
    "round_half_even",
    "safe_ratio",
    "try_parse_day_first",
    "utc_iso_to_local",
    "weekday_label",
]

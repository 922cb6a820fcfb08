"""The sixteen daily statistics: stored type code, name and value slot.

The type codes are the ones the statistics table has always used, so rows
written by this library line up with rows written before it.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    code: int
    name: str
    slot: str


# Type code, name and the value slot that holds it, in code order.
METRICS: tuple[Metric, ...] = (
    Metric(1, "total_users", "value_int"),
    Metric(2, "daily_signups", "value_int"),
    Metric(3, "daily_active_users", "value_int"),
    Metric(4, "daily_paying_users", "value_int"),
    Metric(5, "daily_revenue", "value_bigint"),
    Metric(6, "avg_ccu", "value_int"),
    Metric(7, "peak_ccu", "value_int"),
    Metric(8, "peak_ccu_time", "value_date"),
    Metric(9, "daily_withdrawals", "value_int"),
    Metric(10, "daily_withdrawal_cancels", "value_int"),
    Metric(11, "daily_signup_devices", "value_int"),
    Metric(12, "daily_play_time", "value_bigint"),
    Metric(13, "sessions_per_user", "value_nvarchar"),
    Metric(14, "avg_session_minutes", "value_nvarchar"),
    Metric(15, "daily_effective_signups", "value_int"),
    Metric(16, "daily_sessions", "value_int"),
)

BY_NAME: dict[str, Metric] = {m.name: m for m in METRICS}
BY_CODE: dict[int, Metric] = {m.code: m for m in METRICS}

# Location and app store of a total over every location or store.
ALL = -1

# Largest value a 32-bit column of the original statistics table can hold.
INT32_MAX = 2147483647

# Largest ratio a DECIMAL(7,2) column can hold, in hundredths.
RATIO_MAX_HUNDREDTHS = 9999999

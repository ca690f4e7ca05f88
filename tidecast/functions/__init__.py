"""Column-level helpers shared by the operators."""

from tidecast.functions.dates import (
    calendar_columns,
    day_first_date,
    invoice_timestamp,
    iso_timestamp,
    next_friday_on_or_after,
    strict_date,
    strict_timestamp,
    upload_day,
)
from tidecast.functions.numeric import (
    MACHINE_EPSILON,
    finite_or_null,
    fixed_text,
    is_finite,
    round_half_up,
    safe_pct_change,
    sign_int,
    zero_fill,
)

__all__ = [
    "calendar_columns", "day_first_date", "invoice_timestamp", "iso_timestamp",
    "next_friday_on_or_after", "strict_date", "strict_timestamp", "upload_day",
    "MACHINE_EPSILON", "finite_or_null", "fixed_text", "is_finite", "round_half_up",
    "safe_pct_change", "sign_int", "zero_fill",
]

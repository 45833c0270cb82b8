"""Column expressions shared by the analyses: rounding, safe ratios and calendar parts."""

from shelfmetrics.functions.columns import (
    date_key,
    money,
    month_label,
    ratio,
    round2_ratio,
    utc_date,
)

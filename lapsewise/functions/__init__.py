"""Column expressions shared by the analyses."""

from lapsewise.functions.exprs import (
    BAND_LABELS,
    MISSED,
    PAID,
    bool_to_int,
    change_flag,
    cohort_label,
    is_missed,
    is_paid,
    normalize_status,
    normalize_tier,
    parse_month_date,
    pct,
    round_ratio,
    ticket_band,
    trim_ws,
)

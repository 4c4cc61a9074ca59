"""Column expressions used across the analyses.

All of them are built from native Spark functions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two payment statuses of a clean panel.
PAID = "Paid"
MISSED = "Missed"

# Ticket-size band labels, low to high, with inclusive upper bounds 1000 and 3000.
BAND_LABELS = ("Low (<=1000)", "Mid (1001-3000)", "High (>3000)")
BAND_EDGES = (1000, 3000)

# White space trimmed from text: space, tab, line feed, vertical tab, form feed,
# carriage return and the no-break space U+00A0.
WHITE_SPACE = " \t\n\u000b\f\r\u00a0"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trims white space, including the no-break space U+00A0, from both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_status(c: str | Column) -> Column:
    """Maps a raw status to 'Paid', 'Missed' or NULL.

    Surrounding white space is removed and case is ignored; any other code,
    an empty string and NULL all become NULL.
    """
    s = F.lower(trim_ws(c))
    return F.when(s == "paid", F.lit(PAID)).when(s == "missed", F.lit(MISSED))


def normalize_tier(c: str | Column) -> Column:
    """Maps city-tier spellings such as ' tier-1 ' to 'Tier 1'..'Tier 3', else NULL."""
    s = F.lower(trim_ws(F.translate(_col(c), "-", " ")))
    return F.when(s.isin("tier 1", "tier 2", "tier 3"), F.concat(F.lit("Tier "), F.substring(s, 6, 1)))


def is_missed(status: str | Column = "payment_status") -> Column:
    """1 when the status is 'Missed', else 0 (NULL status included)."""
    return bool_to_int(_col(status) == MISSED)


def is_paid(status: str | Column = "payment_status") -> Column:
    """1 when the status is 'Paid', else 0 (NULL status included)."""
    return bool_to_int(_col(status) == PAID)


def bool_to_int(condition: Column) -> Column:
    """Boolean to 0/1 where NULL becomes 0, unlike a plain cast."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def change_flag(current: str | Column, previous: str | Column) -> Column:
    """1 when a 0/1 flag differs from the previous one; a missing previous counts as -1."""
    return bool_to_int(_col(current) != F.coalesce(_col(previous), F.lit(-1)))


def ticket_band(amount: str | Column = "sip_amount") -> Column:
    """Ticket-size band of a monthly amount; NULL amount gives a NULL band."""
    a = _col(amount)
    low, mid, high = BAND_LABELS
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a <= BAND_EDGES[0], F.lit(low))
        .when(a <= BAND_EDGES[1], F.lit(mid))
        .otherwise(F.lit(high))
    )


def round_ratio(num: str | Column, den: str | Column, scale: int = 2, wide: bool = False) -> Column:
    """num / den rounded exactly to ``scale`` decimals, halves away from zero.

    The quotient is formed in integers, ``(2 * |num| * 10^scale + |den|) div (2 * |den|)``,
    so no binary floating point error can move a half the wrong way; the sign is
    restored afterwards, which never yields -0.0.  NULL when ``den`` is 0 or NULL.
    ``wide`` does the arithmetic in DECIMAL(38, 0) for sums of amounts that could
    overflow 64 bits when multiplied by the scale.
    """
    kind = "decimal(38,0)" if wide else "bigint"
    n = _col(num).cast(kind)
    d = _col(den).cast(kind)
    factor = 10**scale
    safe_d = F.when(d == 0, F.lit(1).cast(kind)).otherwise(d)
    q = F.call_function("div", F.abs(n) * F.lit(2 * factor).cast(kind) + F.abs(safe_d), F.abs(safe_d) * F.lit(2).cast(kind))
    signed = F.when((n < 0) != (safe_d < 0), -q).otherwise(q)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(factor))
    )


def pct(num: str | Column, den: str | Column, wide: bool = False) -> Column:
    """100 * num / den rounded exactly to 2 decimals, halves away from zero."""
    kind = "decimal(38,0)" if wide else "bigint"
    return round_ratio(_col(num).cast(kind) * F.lit(100).cast(kind), den, 2, wide)


def parse_month_date(text: str | Column) -> Column:
    """Parses a day-first date such as '01-07-2023' or '1-7-2023'; fails on bad input."""
    return F.to_date(_col(text), "d-M-yyyy")


def cohort_label(month: str | Column) -> Column:
    """Formats a month as 'Jul 2023'."""
    return F.date_format(_col(month), "MMM yyyy")

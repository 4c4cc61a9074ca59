"""A seven-investor hand-made panel whose results are worked out by hand.

Each letter of a payment string is one month: P paid, M missed.  The data is
made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from lapsewise.schema import FEED_SCHEMA

# investor, category, scheme, start month (2024), amount, tier, payments, lapse month (2024) or None
HAND_PANEL = (
    ("A", "Equity", "SCH1", 1, 500, 1, "MMM", 3),
    ("B", "Equity", "SCH1", 1, 1000, 2, "PMPMMM", 6),
    ("C", "Equity", "SCH2", 1, 1001, 1, "MMPMMPMM", None),
    ("D", "Equity", "SCH2", 2, 3000, 3, "PPPPMMM", 8),
    ("E", "Debt", "SCH3", 1, 3001, 2, "PPPPPPPP", None),
    ("F", "Debt", "SCH4", 2, 5000, 1, "PMPPPPM", None),
    ("G", "Debt", "SCH5", 2, 1000, 3, "PMMM", 5),
)


def hand_rows():
    rows = []
    for inv, cat, scheme, start, amount, tier, pays, lapse in HAND_PANEL:
        lapse_date = dt.date(2024, lapse, 1) if lapse else None
        for i, ch in enumerate(pays):
            month = dt.date(2024, start + i, 1)
            rows.append(
                (
                    inv,
                    scheme,
                    scheme,
                    cat,
                    month,
                    i + 1,
                    amount,
                    "Paid" if ch == "P" else "Missed",
                    None,
                    None,
                    f"Tier {tier}",
                    None,
                    1 if lapse else 0,
                    lapse_date,
                    dt.datetime(2024, start + i, 5, 12, 0, 0),
                )
            )
    return rows


def hand_feed(spark):
    return spark.createDataFrame(hand_rows(), FEED_SCHEMA)

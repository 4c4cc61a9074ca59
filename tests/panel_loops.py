"""The streak and cohort analyses once more, as plain loops over each investor's rows.

Results are rows in the analyses' column order, for comparison on real tables.
"""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal


def pct(part: int, whole: int) -> float | None:
    """100 * part / whole rounded to 2 decimals, halves up."""
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)) if whole else None


def histories(panel) -> dict[str, list]:
    """Each investor's rows in month order."""
    out = defaultdict(list)
    for row in panel:
        out[row.investor_id].append(row)
    return {i: sorted(rows, key=lambda r: r.month_date) for i, rows in out.items()}


def miss_runs(rows: list) -> list[tuple[int, int, int]]:
    """The unbroken runs of missed rows: first and last position, and the run's number among runs of either kind."""
    runs, number, before = [], 0, None
    for i, row in enumerate(rows):
        missed = row.payment_status == "Missed"
        if missed != before:
            number += 1
            if missed:
                runs.append((i, i, number))
        elif missed:
            runs[-1] = (runs[-1][0], i, number)
        before = missed
    return runs


class Loops:
    def __init__(self, panel):
        self.people = histories(panel)
        self.runs = {i: miss_runs(rows) for i, rows in self.people.items()}
        self.end = max(r.month_date for r in panel)

    def missed_streaks(self):
        return [(i, n, b - a + 1, self.people[i][a].month_date, self.people[i][b].month_date) for i, runs in self.runs.items() for a, b, n in runs if b - a >= 2]

    def investor_risk_profile(self):
        out = []
        for i, rows in self.people.items():
            lengths = [b - a + 1 for a, b, _ in self.runs[i]]
            paid, missed = (sum(r.payment_status == s for r in rows) for s in ("Paid", "Missed"))
            current = lengths[-1] if rows[-1].payment_status == "Missed" else 0
            longest = max(lengths, default=0)
            out.append((i, len(rows), paid, missed, longest, current, pct(paid, len(rows)), rows[-1].month_date, longest >= 3))
        return out

    def early_warning_watchlist(self):
        out = []
        for i, _, _, _, longest, current, _, last, _ in self.investor_risk_profile():
            if last == self.end and longest < 3 and current:
                row = self.people[i][-1]
                out.append((i, row.scheme_code, row.sebi_category, row.sip_amount, current, "First miss" if current == 1 else "Final warning"))
        return out

    def recovery_after_miss_run(self):
        recovered, all_runs = Counter(), Counter()
        for i, runs in self.runs.items():
            for a, b, _ in runs:
                all_runs[b - a + 1] += 1
                recovered[b - a + 1] += b + 1 < len(self.people[i]) and self.people[i][b + 1].payment_status == "Paid"
        return [(n, recovered[n], k - recovered[n], pct(recovered[n], k)) for n, k in all_runs.items()]

    def streak_length_histogram(self):
        lengths = Counter(s[2] for s in self.missed_streaks())
        return [(n, lengths[n]) for n in range(3, max(lengths, default=2) + 1)]

    def streak_length_summary(self):
        x = sorted(float(s[2]) for s in self.missed_streaks())
        return [(len(x), statistics.mean(x), statistics.stdev(x), x[0], *statistics.quantiles(x, n=4, method="inclusive"), x[-1])]

    def churn_reconciliation(self):
        flagged = {i for i, rows in self.people.items() if any(r.discontinued == 1 for r in rows)}
        stopped = {i for i, rows in self.people.items() if rows[-1].month_date < self.end}
        streaks = len({s[0] for s in self.missed_streaks()})
        by_cohort = len(stopped) + len(flagged - stopped) - len(stopped - flagged)
        return [(len(flagged), streaks, streaks, by_cohort, len(flagged) == streaks == by_cohort)]

    def cohort_retention(self):
        sizes, active = Counter(), defaultdict(set)
        for i, rows in self.people.items():
            sizes[rows[0].month_date] += 1
            for row in rows:
                active[rows[0].month_date, row.tenure_months].add(i)
        out, place = [], Counter()
        for start, tenure in sorted(active):
            place[start] += 1
            n = len(active[start, tenure])
            out.append((start, tenure, n, sizes[start], pct(n, sizes[start]), place[start]))
        return out

    def earliest_cohort_retention(self):
        rows = self.cohort_retention()
        return [r[1:5] for r in rows if r[0] == rows[0][0]]

    def cohort_series(self):
        points = defaultdict(list)
        for start, tenure, _, _, share, _ in self.cohort_retention():
            points[start].append((tenure, share))
        return [(start, f"{start:%b %Y}", tuple(found)) for start, found in points.items()]

    def cohort_retention_matrix(self):
        return [(start, *[dict(found).get(t) for t in (1, 12, 24, 36)]) for start, _, found in self.cohort_series()]

    def chained_ctes(self):
        return [r[:4] for r in self.cohort_retention()]

    attach_cohort_size = chained_ctes

"""DuckDB statements of the building-block jobs, for checking them against the same tables."""

from __future__ import annotations

from lapsewise.plans.analyses_sql import _BAND, _STATUS, PANEL_CTE, _pct, _round, _with

_P = _with(PANEL_CTE)

READ_PANEL_CSV_SQL = _P + """
SELECT investor_id, scheme_code, scheme_name, sebi_category, month_date, tenure_months, sip_amount, payment_status,
       nav_value, age, city_tier, occupation_type, discontinued, discontinuation_date FROM p"""

PROJECT_RENAME_SQL = _P + """
SELECT investor_id, sebi_category, tenure_months AS tenure_at_lapse FROM p
WHERE discontinued = 1 AND month_date = discontinuation_date"""

PAYMENT_FLAGS_SQL = _P + "SELECT investor_id, month_date, CAST(payment_status = 'Missed' AND payment_status IS NOT NULL AS INTEGER) AS is_missed FROM p"

MISSED_ROWS_SQL = _P + "SELECT * FROM p WHERE payment_status = 'Missed'"

LAPSE_ROWS_SQL = _P + "SELECT * FROM p WHERE discontinued = 1 AND month_date = discontinuation_date"

HAVING_MIN_COUNT_SQL = _P + """
SELECT investor_id, count(*) AS missed_rows FROM p WHERE payment_status = 'Missed' GROUP BY investor_id HAVING count(*) >= 3"""

FILTER_TO_MINIMUM_SQL = _P + """
, c AS (SELECT p.investor_id, p.month_date, p.tenure_months, min(p.month_date) OVER (PARTITION BY p.investor_id) AS cohort_month FROM p)
SELECT cohort_month, investor_id, month_date, tenure_months FROM c WHERE cohort_month = (SELECT min(cohort_month) FROM c)"""

GROUP_COUNT_SQL = _P + "SELECT sebi_category, count(*) AS rows FROM p GROUP BY sebi_category"

CONDITIONAL_SUM_SQL = _P + """
SELECT investor_id, sebi_category, count(*) FILTER (WHERE payment_status = 'Missed') AS total_missed FROM p GROUP BY ALL"""

COLLAPSE_TO_INVESTOR_SQL = _P + "SELECT investor_id, sebi_category, max(discontinued) AS discontinued FROM p GROUP BY ALL"

GROUP_DATE_BOUNDS_SQL = _P + "SELECT investor_id, min(month_date) AS first_month, max(month_date) AS last_month FROM p GROUP BY ALL"

GROUP_MEAN_SQL = _P + f"SELECT sebi_category, {_round('sum(sip_amount)', 'count(sip_amount)', 2)} AS avg_sip_amount FROM p GROUP BY ALL"

DISTINCT_COUNT_SQL = _P + "SELECT scheme_code, count(DISTINCT investor_id) AS investors FROM p GROUP BY ALL"

CONDITIONAL_DISTINCT_COUNT_SQL = _P + """
SELECT scheme_code, count(DISTINCT CASE WHEN discontinued = 1 THEN investor_id END) AS discontinued_investors FROM p GROUP BY ALL"""

NAMED_AGGREGATES_SQL = _P + """
SELECT sebi_category, count(flag) AS total_investors, CAST(sum(flag) AS BIGINT) AS discontinued_investors
FROM (SELECT investor_id, sebi_category, max(discontinued) AS flag FROM p GROUP BY ALL) t GROUP BY ALL"""

DISTINCT_ROWS_SQL = _P + """
SELECT DISTINCT investor_id, sebi_category, tenure_months FROM p WHERE discontinued = 1 AND month_date = discontinuation_date"""

_FLAGS = """
, fl AS (SELECT investor_id, month_date, CASE WHEN payment_status = 'Missed' THEN 1 ELSE 0 END AS is_missed FROM p)"""

PREVIOUS_MISSED_SQL = _P + _FLAGS + """
SELECT *, lag(is_missed) OVER (PARTITION BY investor_id ORDER BY month_date) AS prev_missed FROM fl"""

GLOBAL_NTILE_SQL = _P + """
SELECT investor_id, sip_amount, total_missed,
       CAST(ntile(4) OVER (ORDER BY total_missed DESC, investor_id ASC, sip_amount ASC NULLS FIRST) AS INTEGER) AS risk_quartile
FROM (SELECT investor_id, sip_amount, count(*) FILTER (WHERE payment_status = 'Missed') AS total_missed FROM p GROUP BY ALL) s"""

NEXT_STATUSES_SQL = _P + """
SELECT investor_id, month_date, payment_status,
       lead(payment_status, 1) OVER w AS next_status, lead(payment_status, 2) OVER w AS status_after_next
FROM p WINDOW w AS (PARTITION BY investor_id ORDER BY month_date)"""

SORT_ROWS_SQL = _P + "SELECT * FROM p ORDER BY investor_id ASC, month_date DESC"

SORT_BY_LABELS_SQL = _P + f"""
SELECT {_BAND} AS sip_band, count(*) AS total_rows, count(*) FILTER (WHERE discontinued = 1) AS discontinued_rows,
       {_pct('count(*) FILTER (WHERE discontinued = 1)', 'count(*)')} AS row_churn_pct
FROM p GROUP BY 1"""

ROUND_RATIO_SQL = _P + f"""
SELECT investor_id, {_round("count(*) FILTER (WHERE payment_status = 'Missed')", 'count(*)', 2)} AS miss_ratio FROM p GROUP BY ALL"""

PCT_SQL = _P + f"""
SELECT investor_id, {_pct("count(*) FILTER (WHERE payment_status = 'Paid')", 'count(*)')} AS paid_pct FROM p GROUP BY ALL"""

CHANGE_FLAG_SQL = _P + _FLAGS + """
SELECT *, CASE WHEN is_missed <> coalesce(lag(is_missed) OVER (PARTITION BY investor_id ORDER BY month_date), -1) THEN 1 ELSE 0 END AS changed
FROM fl"""

BOOL_TO_INT_SQL = _P + """
SELECT investor_id, month_date,
       CASE WHEN discontinued = 1 AND month_date = discontinuation_date THEN 1 ELSE 0 END AS is_lapse_row FROM p"""

PARSE_MONTH_DATE_SQL = _P + """
SELECT investor_id, month_date,
       CAST(day(month_date) AS VARCHAR) || '-' || CAST(month(month_date) AS VARCHAR) || '-' || CAST(year(month_date) AS VARCHAR) AS month_text,
       month_date AS parsed
FROM p"""

COHORT_LABEL_SQL = _P + """
SELECT investor_id, min(month_date) AS cohort_month, strftime(min(month_date), '%b %Y') AS cohort_label FROM p GROUP BY ALL"""

SHARE_OF_TOTAL_SQL = _P + f"""
SELECT sebi_category, rows, {_pct('rows', 'sum(rows) OVER ()')} AS pct_of_rows
FROM (SELECT sebi_category, count(*) AS rows FROM p GROUP BY ALL) t"""

PRIMITIVES_SQL = {
    "read_panel_csv": READ_PANEL_CSV_SQL,
    "project_rename": PROJECT_RENAME_SQL,
    "payment_flags": PAYMENT_FLAGS_SQL,
    "missed_rows": MISSED_ROWS_SQL,
    "lapse_rows": LAPSE_ROWS_SQL,
    "having_min_count": HAVING_MIN_COUNT_SQL,
    "filter_to_minimum": FILTER_TO_MINIMUM_SQL,
    "group_count": GROUP_COUNT_SQL,
    "conditional_sum": CONDITIONAL_SUM_SQL,
    "collapse_to_investor": COLLAPSE_TO_INVESTOR_SQL,
    "group_date_bounds": GROUP_DATE_BOUNDS_SQL,
    "group_mean": GROUP_MEAN_SQL,
    "distinct_count": DISTINCT_COUNT_SQL,
    "conditional_distinct_count": CONDITIONAL_DISTINCT_COUNT_SQL,
    "named_aggregates": NAMED_AGGREGATES_SQL,
    "distinct_rows": DISTINCT_ROWS_SQL,
    "previous_missed": PREVIOUS_MISSED_SQL,
    "global_ntile": GLOBAL_NTILE_SQL,
    "next_statuses": NEXT_STATUSES_SQL,
    "sort_rows": SORT_ROWS_SQL,
    "sort_by_labels": SORT_BY_LABELS_SQL,
    "round_ratio": ROUND_RATIO_SQL,
    "pct": PCT_SQL,
    "change_flag": CHANGE_FLAG_SQL,
    "bool_to_int": BOOL_TO_INT_SQL,
    "parse_month_date": PARSE_MONTH_DATE_SQL,
    "cohort_label": COHORT_LABEL_SQL,
    "share_of_total": SHARE_OF_TOTAL_SQL,
}

# Job name in ``lapsewise.plans.primitives`` for each key whose function name differs.
JOB_NAMES = {
    "read_panel_csv": "read_panel_csv_job",
    "lapse_rows": "lapse_rows_job",
    "round_ratio": "round_ratio_job",
    "pct": "pct_job",
    "change_flag": "change_flag_job",
    "bool_to_int": "bool_to_int_job",
    "parse_month_date": "parse_month_date_job",
    "cohort_label": "cohort_label_job",
}

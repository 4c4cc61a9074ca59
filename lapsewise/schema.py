"""Schemas of the investor-month panel and the tables it is built from."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 columns of the investor-month panel, in table order.
PANEL_COLUMNS = (
    "investor_id",
    "scheme_code",
    "scheme_name",
    "sebi_category",
    "month_date",
    "tenure_months",
    "sip_amount",
    "payment_status",
    "nav_value",
    "age",
    "city_tier",
    "occupation_type",
    "discontinued",
    "discontinuation_date",
)

_PANEL_TYPES = {
    "investor_id": T.StringType(),
    "scheme_code": T.StringType(),
    "scheme_name": T.StringType(),
    "sebi_category": T.StringType(),
    "month_date": T.DateType(),
    "tenure_months": T.IntegerType(),
    "sip_amount": T.IntegerType(),
    "payment_status": T.StringType(),
    "nav_value": T.DoubleType(),
    "age": T.IntegerType(),
    "city_tier": T.StringType(),
    "occupation_type": T.StringType(),
    "discontinued": T.IntegerType(),
    "discontinuation_date": T.DateType(),
}

PANEL_SCHEMA = T.StructType([T.StructField(c, _PANEL_TYPES[c], True) for c in PANEL_COLUMNS])

# The clean panel keeps the arrival stamp of the row that won.
FEED_COLUMNS = PANEL_COLUMNS + ("received_at",)
FEED_SCHEMA = T.StructType(list(PANEL_SCHEMA.fields) + [T.StructField("received_at", T.TimestampType(), True)])

SCHEMES_SCHEMA = T.StructType(
    [
        T.StructField("scheme_code", T.StringType(), True),
        T.StructField("scheme_name", T.StringType(), True),
        T.StructField("sebi_category", T.StringType(), True),
        T.StructField("fund_house", T.StringType(), True),
        T.StructField("plan_type", T.StringType(), True),
        T.StructField("launch_date", T.DateType(), True),
        T.StructField("min_sip_amount", T.IntegerType(), True),
        T.StructField("expense_ratio_pct", T.DoubleType(), True),
    ]
)

INVESTORS_SCHEMA = T.StructType(
    [
        T.StructField("investor_id", T.StringType(), True),
        T.StructField("registered_on", T.DateType(), True),
        T.StructField("birth_year", T.IntegerType(), True),
        T.StructField("city_tier", T.StringType(), True),
        T.StructField("occupation_type", T.StringType(), True),
        T.StructField("kyc_status", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("investor_id", T.StringType(), True),
        T.StructField("scheme_code", T.StringType(), True),
        T.StructField("due_month", T.DateType(), True),
        T.StructField("payment_status", T.StringType(), True),
        T.StructField("amount", T.IntegerType(), True),
        T.StructField("failure_reason", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("ingest_time", T.TimestampType(), True),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "sip_payments": FEED_SCHEMA,
    "schemes": SCHEMES_SCHEMA,
    "investors": INVESTORS_SCHEMA,
    "payment_events": EVENTS_SCHEMA,
    "panel_csv_rows": CSV_LINES_SCHEMA,
}

"""Input table schemas and built table names. All input columns are nullable."""

COUNTRY = "customer_country"
CATEGORY = "taxonomy_business_category_group"

_ACTIVITY_FIELDS = {
    "customer_id": "bigint",
    "subscription_id": "bigint",
    "from_date": "date",
    "to_date": "date",
}
_DELIVERY_TIME_FIELDS = {"received_at": "timestamp_ntz", "changed_at": "timestamp_ntz"}

# The three tables of a full export, in load order.
RAW_TABLES = {
    "customers": {"customer_id": "bigint", COUNTRY: "string"},
    "activity": _ACTIVITY_FIELDS,
    "acq_orders": {"customer_id": "bigint", CATEGORY: "string"},
}

INPUT_TABLES = {
    **RAW_TABLES,
    "export_lines": {
        "line_id": "bigint",
        "export_date": "date",
        "file_name": "string",
        "chunk_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "activity_feed": {
        "delivery_id": "bigint",
        **_DELIVERY_TIME_FIELDS,
        **_ACTIVITY_FIELDS,
    },
    "customer_feed": {
        "change_id": "bigint",
        **_DELIVERY_TIME_FIELDS,
        "change_type": "string",
        **RAW_TABLES["customers"],
    },
    "report_requests": {
        "request_id": "bigint",
        "countries": "array<string>",
        "categories": "array<string>",
        "month_start": "date",
        "month_end": "date",
        "cohort_start": "date",
        "cohort_end": "date",
        "grain": "string",
        "max_tenure_months": "bigint",
        "timeframes": "array<string>",
    },
    "country_markets": {COUNTRY: "string", "market": "string"},
    "period_prices": {
        "customer_id": "bigint",
        "subscription_id": "bigint",
        "from_date": "date",
        "revision": "bigint",
        "term_months": "bigint",
        "price_cents": "bigint",
    },
}

ACTIVITY_COLUMNS = tuple(_ACTIVITY_FIELDS)
# Composite key: the same subscription ID under two customers identifies two distinct subscriptions.
SUBSCRIPTION_KEY = ("customer_id", "subscription_id")
PERIOD_KEY = (*SUBSCRIPTION_KEY, "subscription_period_start_date")

RAW_NAMESPACE = "raw"
PERIOD_FACT = "fct_customer_subscription_period"
CUSTOMER_DIMENSION = "dim_customer"
DATE_DIMENSION = "dim_date"
MONTHLY_FACT = "fct_customer_monthly_activity"
# Partition both fact tables by year so that reports read and merges rewrite only the years they need.
MONTHLY_PARTITION_EXPR = "year(month_start_date)"
PERIOD_PARTITION_EXPR = (
    "greatest(2014, least(year(subscription_period_start_date), 2030))"
)


def get_schema_ddl(table: str) -> str:
    """Return an input table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in INPUT_TABLES[table].items()
    )

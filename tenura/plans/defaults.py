"""Default dates and selections for jobs. Dates are fixed, so results never depend on the system clock."""

from datetime import date

from tenura.operators.metrics import MetricRequest
from tenura.operators.selection import Selection

# Reports exclude the last three weeks of the bulk tables, where open periods are recorded as snapshots.
AS_OF = date(2024, 7, 24)
BUILD_DATES = (date(2024, 6, 30), AS_OF)
TRADING_START = date(2019, 1, 1)
EXTRACT_DATE = date(2024, 8, 16)
FEED_START = date(2024, 8, 17)
FEED_AS_OF = date(2024, 11, 15)
TRAILING_YEAR_START = date(2023, 7, 25)

# Model cutoffs are early enough for outcomes to be known by the as-of date, so every run is a backtest.
QUARTER_AGO = date(2024, 3, 31)
HALF_YEAR_AGO = date(2023, 12, 31)
YEAR_AGO = date(2023, 6, 30)

CAMPAIGN_REVIEW = Selection(
    countries=("Aldermoor", "São Veludo", "Drusk, Republic of"),
    categories=("Paid Search", "Paid Social", "Referral"),
    months=(date(2023, 1, 1), date(2024, 6, 1)),
    cohorts=(date(2021, 1, 1), date(2023, 12, 1)),
)
PARTNER_REVIEW = Selection(
    categories=("Referral", "Partners, Retail"),
    months=(date(2023, 6, 15), date(2024, 7, 1)),
    cohorts=(date(2020, 1, 1), date(2024, 3, 1)),
)
HOME_COHORTS = Selection(
    countries=("Aldermoor", "Brevia"), cohorts=(date(2022, 2, 1), date(2024, 7, 1))
)
COMPARED_QUARTERS = ("2022-Q1", "2023-Q1", "2023-Q4", "2024-Q2")

METRIC_REQUESTS = {
    "monthly_health": MetricRequest(
        ("active_customer_months", "retention_rate", "churn_rate", "quick_ratio")
    ),
    "quarterly_by_country": MetricRequest(
        (
            "active_customers",
            "churn_rate",
            "subscriptions_started",
            "renewals_per_active_month",
        ),
        dimensions=("country",),
        grain="quarter",
    ),
    "yearly_by_category": MetricRequest(
        ("joined_customers", "still_active_share", "reactivation_rate"),
        dimensions=("category",),
        grain="year",
    ),
    "yearly_by_cohort": MetricRequest(
        ("active_days", "retention_rate"), dimensions=("cohort_year",), grain="year"
    ),
    "yearly_by_tenure": MetricRequest(
        ("churn_rate", "renewals"), dimensions=("tenure",), grain="year"
    ),
    "weekly_by_status": MetricRequest(
        ("joined_customers", "renewals"), dimensions=("status",), grain="week"
    ),
}

"""Data dictionary for the staging views and the four built tables."""

from tenura.sources.schemas import CATEGORY, COUNTRY

COLUMN_DESCRIPTIONS = {
    "customer_id": "The account. It is meant to be unique and filled, but the source enforces neither.",
    COUNTRY: "The account's country, spelt as the source has it.",
    CATEGORY: "The category of the order that won the customer; null without one.",
    "subscription_id": "A recurring subscription. One id under two customers makes two subscriptions.",
    "from_date": "The first day of a reported period.",
    "to_date": "The last day of a reported period. Null does not mean that it is still running.",
    "subscription_period_start_date": "The period's first day.",
    "subscription_period_end_date": "The period's last day: the latest end reported for its start.",
    "subscription_start_date": "The earliest start of any of the subscription's periods.",
    "subscription_period": "The period's number in its subscription, from 1.",
    "customer_join_date": "The earliest start of any of the customer's periods; null without one.",
    "customer_status": "Inactive if it never subscribed, Active if paid up to the as-of date, else Expired.",
    "date_day": "A day of the calendar.",
    "day_of_week": "Monday is 1 and Sunday 7.",
    "day_name": "The weekday's full English name.",
    "is_weekend": "Whether the day is a Saturday or a Sunday.",
    "month_start_date": "The first day of the month.",
    "month_end_date": "The last day of the month.",
    "month_name": "The month's full English name.",
    "quarter_start_date": "The first day of the quarter.",
    "year_number": "The calendar year.",
    "first_active_date": "The customer's earliest start, even of a broken period.",
    "cohort_month": "The first day of the month of the customer's earliest start.",
    "months_since_acquisition": "The customer's tenure: 0 in the cohort month.",
    "active_days": "The days of the month that any of the customer's periods covers.",
    "non_active_days": "The days of the month that none of the customer's periods covers.",
    "is_active": "Whether at least one day of the month is covered.",
    "is_acquisition": "Whether this is the customer's cohort month.",
    "is_reactivation": "Whether the customer is active after an inactive month.",
    "is_churn": "Whether the customer is inactive after an active month.",
}

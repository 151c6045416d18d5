"""Subscription retention analytics on Spark: churn, cohorts and forecasts from subscription periods."""

__version__ = "0.2.0"

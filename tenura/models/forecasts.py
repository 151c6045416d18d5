"""Forecast cohort retention and active customers with the chain-ladder method.

Between consecutive tenure months, a cohort is assumed to change by the pooled ratio of all older cohorts. Spark
aggregates activity into cohort-by-month cells, and the ratios are estimated from their totals, which the calendar
range bounds at 16,290 rows. Only cells up to the cutoff are used for fitting; later ones provide the actual values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import CALENDAR_MONTHS, cutoff_month, month_end, month_start
from tenura.operators.coverage import active_months, explode_months
from tenura.operators.dimensions import deduplicate_customer_labels
from tenura.sources.schemas import COUNTRY
from tenura.sources.scratch import materialize

# Lookback window before the cutoff, used to estimate acquisition volume and each country's share of it.
RECENT_MONTHS = 6


@dataclass(frozen=True)
class CohortModel:
    """A retention curve by tenure, and the size of every cohort up to the cutoff."""

    retention: np.ndarray
    intake: np.ndarray

    @classmethod
    def fit(cls, cells: DataFrame, last_month: int) -> Self:
        """Fit on cells up to and including ``last_month``. Retention stays flat beyond the longest observed tenure."""
        active = np.zeros((last_month + 1, CALENDAR_MONTHS))
        totals = (
            cells.where(f"month <= {last_month}")
            .groupBy("cohort", "month")
            .sum("active")
        )
        for cohort, month, customer_count in totals.collect():
            active[cohort, month - cohort] = customer_count
        ratios = np.ones(CALENDAR_MONTHS)
        for tenure in range(1, last_month + 1):
            previous_active, current_active = active[
                : last_month + 1 - tenure, tenure - 1 : tenure + 1
            ].sum(axis=0)
            # Add-one smoothing keeps a few long-tenure customers from dominating the ratio.
            ratios[tenure] = (current_active + 1) / (previous_active + 1)
        return cls(np.cumprod(ratios), active[:, 0])

    def carried_forward(self, last_month: int, keys: Sequence[str] = ()) -> Column:
        """Project a cohort's active count at the cutoff along the retention curve, for cells from the cutoff onward."""
        at_cutoff = F.expr(f"max(if(month = {last_month}, active, NULL))").over(
            Window.partitionBy(*keys, "cohort")
        )
        curve = F.lit(self.retention)
        return (
            at_cutoff
            * F.get(curve, F.expr("month - cohort"))
            / F.get(curve, F.expr(f"{last_month} - cohort"))
        )

    @property
    def is_seasonal(self) -> bool:
        """Whether the recent months have enough acquisition history for a year-over-year comparison."""
        return np.count_nonzero(self.intake[-12 - RECENT_MONTHS : -12]) == RECENT_MONTHS

    def newcomers_per_recent_joiner(self, horizon: int) -> np.ndarray:
        """Forecast monthly active customers acquired after the cutoff, per recently acquired customer.

        Acquisition repeats last year's monthly pattern, scaled by year-over-year growth. Without a prior year to
        compare with, it stays at its recent mean.
        """
        if self.is_seasonal:
            acquisition_ratios = (
                np.resize(self.intake[-12:], horizon)
                / self.intake[-12 - RECENT_MONTHS : -12].sum()
            )
        else:
            acquisition_ratios = np.full(horizon, 1 / RECENT_MONTHS)
        return np.convolve(acquisition_ratios, self.retention)[:horizon]


def cohort_curve_forecast(
    activity: DataFrame, cutoff: date, horizon: int = 12, cohorts: int = 6
) -> DataFrame:
    """Return predicted and actual retention percentages of the latest monthly cohorts, per month after the cutoff."""
    last_month = cutoff_month(cutoff)
    cells = _cohort_cells(
        active_months(activity, month_end(last_month + horizon)), last_month + horizon
    )
    predicted = CohortModel.fit(cells, last_month).carried_forward(last_month)
    return (
        cells.where(
            f"cohort BETWEEN {last_month - cohorts + 1} AND {last_month} AND month >= {last_month}"
        )
        .withColumn("predicted", predicted)
        .where(f"month > {last_month}")
        .select(
            month_start("cohort").alias("cohort_month"),
            month_start("month").alias("month_start_date"),
            "cohort_size",
            F.expr("least(predicted / cohort_size, 1) * 100 AS predicted_pct"),
            F.expr("active / cohort_size * 100 AS actual_pct"),
            F.lit("chain_ladder").alias("method"),
        )
    )


def active_customers_forecast(
    activity: DataFrame, customers: DataFrame, cutoff: date, horizon: int = 6
) -> DataFrame:
    """Return predicted and actual monthly active customers for each country with active customers at the cutoff.

    Each country's forecast combines retention of its existing cohorts with future acquisitions, allocated by its
    share of recent acquisitions.
    """
    last_month = cutoff_month(cutoff)
    activity_with_country = active_months(
        activity, month_end(last_month + horizon)
    ).join(deduplicate_customer_labels(customers, COUNTRY), "customer_id", "left")
    cells = _cohort_cells(activity_with_country, last_month + horizon, [COUNTRY])
    model = CohortModel.fit(cells, last_month)
    recent_acquisitions = F.expr(
        f"if(cohort BETWEEN {last_month - RECENT_MONTHS + 1} AND {last_month}, cohort_size, 0)"
    )
    new_customers = recent_acquisitions * F.get(
        F.lit(model.newcomers_per_recent_joiner(horizon)),
        F.col("month") - (last_month + 1),
    )
    active_at_cutoff = F.expr(
        f"bool_or(month = {last_month} AND actual_customers > 0)"
    ).over(Window.partitionBy(COUNTRY))
    return (
        cells.where(f"month >= {last_month}")
        .withColumn(
            "predicted", model.carried_forward(last_month, [COUNTRY]) + new_customers
        )
        .groupBy(COUNTRY, "month")
        .agg(
            F.sum("predicted").alias("predicted_customers"),
            F.sum("active").alias("actual_customers"),
        )
        .withColumn("in_business", active_at_cutoff)
        .where(f"in_business AND month > {last_month}")
        .select(
            COUNTRY,
            month_start("month").alias("month_start_date"),
            "predicted_customers",
            "actual_customers",
        )
        .withColumn(
            "method",
            F.lit(f"chain_ladder_{'seasonal' if model.is_seasonal else 'flat'}_intake"),
        )
    )


def _cohort_cells(
    customers: DataFrame, end_month: int, keys: Sequence[str] = ()
) -> DataFrame:
    customer_months = explode_months(customers, "first_month", end_month)
    return materialize(
        customer_months.groupBy(
            *keys, F.col("first_month").alias("cohort"), "month"
        ).agg(
            F.count("*").alias("cohort_size"), F.count_if("is_active").alias("active")
        )
    )

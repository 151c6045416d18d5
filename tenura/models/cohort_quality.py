"""Compare cohort retention, adjusted for tenure.

Raw retention is biased upward for recent cohorts, which have only been observed in their high-retention early months.
Each cell's active customers are therefore modelled as eligible customers times a cohort factor times a tenure factor.
"""

import numpy as np
from pyspark.sql import DataFrame

from tenura.functions.rows import create_local_df
from tenura.operators.cohorts import TENURE_COLUMN, compute_cohort_counts

_SCHEMA = "cohort_month date, eligible_months bigint, active_months bigint, quality_index double"


def cohort_quality_index(monthly: DataFrame, iterations: int = 50) -> DataFrame:
    """Estimate each monthly cohort's factor by iterative proportional fitting on tenure >= 1. Above 1 is better.

    Spark aggregates the monthly table to one cell per cohort month and tenure. The cell count depends on the date
    range rather than the number of customers, so the fit takes only a few array operations on the driver.
    """
    cells = compute_cohort_counts(monthly.where(f"{TENURE_COLUMN} > 0")).toArrow()
    cohorts, cohort_index = np.unique(
        cells["cohort_month"].to_numpy(), return_inverse=True
    )
    _, tenure_index = np.unique(cells[TENURE_COLUMN].to_numpy(), return_inverse=True)
    active = cells["active_customers"].to_numpy()
    eligible = cells["eligible_customers"].to_numpy()

    def fit_factors(group_index: np.ndarray, other_factor: np.ndarray) -> np.ndarray:
        expected = np.bincount(group_index, eligible * other_factor)
        return np.divide(
            np.bincount(group_index, active),
            expected,
            out=np.zeros(len(expected)),
            where=expected != 0,
        )

    quality = np.ones(len(cohorts))
    for _ in range(iterations):
        quality = fit_factors(
            cohort_index, fit_factors(tenure_index, quality[cohort_index])[tenure_index]
        )
    totals = (
        np.bincount(cohort_index, counts).astype(np.int64)
        for counts in (eligible, active)
    )
    return create_local_df(
        monthly.sparkSession, list(zip(cohorts.tolist(), *totals, quality)), _SCHEMA
    )

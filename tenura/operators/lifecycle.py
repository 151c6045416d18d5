"""Customer lifecycle transitions between the new, retained, churned, dormant and reactivated states.

Most of these reports shuffle once, to reduce each customer to a bitset of active months. The months are then
exploded and counted within the same task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions import bitsets
from tenura.functions.dates import (
    last_complete_month,
    month_end,
    month_index,
    month_start,
    quarter_index,
    reporting_month,
)
from tenura.functions.intervals import explode_range, fill_gaps, running_total
from tenura.functions.rows import sum_columns
from tenura.operators.coverage import (
    active_months,
    clip_to_date_range,
    drop_null_customer_ids,
    explode_months,
)
from tenura.operators.dimensions import deduplicate_customer_labels
from tenura.operators.monthly import count_active_days_by_month
from tenura.sources.schemas import CATEGORY, COUNTRY

# Indexed by state code: 1 if active this month, plus 2 if active the previous month; new customers are always 4.
STATES = ("dormant", "reactivated", "churned", "retained", "new")


def count_state_transitions(
    activity: DataFrame, as_of: date, since: int = 0
) -> DataFrame:
    """Count customers per ``month`` and state transition from ``since`` on. New ones have a null ``from_state``."""
    exploded_month = explode_range(
        f"greatest(first_month, {since})", reporting_month(as_of)
    )
    months = active_months(activity, as_of).withColumn("month", exploded_month)
    from_code = F.when(F.expr("month > first_month"), _state_code("month - 1"))
    transitions = months.groupBy(
        "month", from_code.alias("from_code"), _state_code("month").alias("to_code")
    ).count()
    state_names = F.lit(list(STATES))
    return transitions.select(
        "month",
        F.get(state_names, "from_code").alias("from_state"),
        F.get(state_names, "to_code").alias("to_state"),
        F.col("count").alias("customers"),
    )


def _state_code(month: str) -> Column:
    is_active, was_active = (
        bitsets.contains("months", position).cast("int")
        for position in (month, f"{month} - 1")
    )
    return F.when(F.expr(f"{month} = first_month"), STATES.index("new")).otherwise(
        is_active + was_active * 2
    )


def compute_lifecycle_transitions(activity: DataFrame, as_of: date) -> DataFrame:
    """Count monthly transitions between the five states, with each one's share of transitions from the same state."""
    transitions = count_state_transitions(activity, as_of).where(
        "from_state IS NOT NULL"
    )
    return transitions.select(
        month_start("month").alias("month_start_date"),
        "from_state",
        "to_state",
        "customers",
        F.expr(
            "customers / sum(customers) OVER (PARTITION BY month, from_state) AS share"
        ),
    )


def compute_rates_by_min_active_days(
    activity: DataFrame, as_of: date, min_days: Sequence[int] = (1, 7, 15, 28)
) -> DataFrame:
    """Compute monthly customer counts and churn rate for each threshold of minimum active days per month."""
    if not min_days or min(min_days) < 1:
        raise ValueError("being active takes at least one day")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    is_consecutive = F.lag("month").over(customer_window) == F.expr("month - 1")
    lookback_cols = {
        "days_before": F.when(
            is_consecutive, F.lag("active_days").over(customer_window)
        ),
        "best_before": F.max("active_days").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    months = count_active_days_by_month(drop_null_customer_ids(activity)).withColumn(
        "month", month_index("month_start_date")
    )
    history = months.withColumns(lookback_cols).fillna(0, list(lookback_cols))
    meets_threshold = "active_days >= min_days"
    counts = (
        history.withColumn(
            "min_days", F.explode(F.lit(sorted(set(min_days))).cast("array<bigint>"))
        )
        .groupBy("min_days", "month")
        .agg(
            F.expr(f"count_if({meets_threshold}) AS active_customers"),
            F.expr(
                f"count_if({meets_threshold} AND best_before < min_days) AS new_customers"
            ),
            F.expr(
                f"count_if({meets_threshold} AND days_before >= min_days) AS retained"
            ),
        )
    )
    prior_active = F.lag("active_customers", default=0).over(
        Window.partitionBy("min_days").orderBy("month")
    )
    return (
        fill_gaps(counts, ["min_days"], "month", reporting_month(as_of))
        .withColumns({"prior": prior_active, "month_start_date": month_start("month")})
        .selectExpr(
            "min_days",
            "month_start_date",
            "active_customers",
            "new_customers",
            "active_customers - new_customers - retained AS reactivated_customers",
            "prior - retained AS churned_customers",
            "try_divide(prior - retained, prior) AS churn_rate",
        )
    )


def compute_quarterly_market_retention(
    activity: DataFrame, customers: DataFrame, markets: DataFrame, as_of: date
) -> DataFrame:
    """Compute quarter-on-quarter retention per market, through the last quarter completed by ``as_of``.

    Counts are aggregated per country before the join to markets, so the largest country does not become a hot key.
    """
    last_quarter = (last_complete_month(as_of) + 1) // 3 - 1
    quarters = (
        clip_to_date_range(
            drop_null_customer_ids(activity),
            quarter_index,
            last_day=month_end(last_quarter * 3 + 2),
        )
        .groupBy("customer_id")
        .agg(
            F.min("lo").alias("first_quarter"),
            bitsets.union_of_spans("lo", "hi").alias("quarters"),
        )
        .join(deduplicate_customer_labels(customers, COUNTRY), "customer_id", "left")
        .withColumn("quarter", explode_range("first_quarter", last_quarter))
    )
    is_active = bitsets.contains("quarters", "quarter")
    was_active = bitsets.contains("quarters", "quarter - 1")
    conditions = {
        "active_customers": is_active,
        "retained_customers": is_active & was_active,
        "churned_customers": ~is_active & was_active,
    }
    return (
        quarters.groupBy(COUNTRY, "quarter")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .join(markets, COUNTRY, "left")
        .groupBy(
            "market", month_start(F.expr("quarter * 3")).alias("quarter_start_date")
        )
        .agg(*sum_columns(conditions))
        .withColumn(
            "retention_rate",
            F.expr(
                "try_divide(retained_customers, retained_customers + churned_customers)"
            ),
        )
    )


def compute_first_churn_survival(
    activity: DataFrame, acq_orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute Kaplan-Meier survival curves of months to first churn, per acquisition category.

    Customers who haven't churned by the as-of month are right-censored: they count as at risk through that month.
    """
    last_month = reporting_month(as_of)
    duration_counts = (
        active_months(activity, as_of)
        .join(deduplicate_customer_labels(acq_orders, CATEGORY), "customer_id", "left")
        .withColumn("first_gap", bitsets.next_clear_bit("months", "first_month"))
        .groupBy(
            F.col(CATEGORY).alias("category"),
            F.expr(f"least(first_gap, {last_month}) - first_month AS ending"),
        )
        .agg(
            F.expr(f"count_if(first_gap <= {last_month}) AS churned"),
            F.expr(f"count_if(first_gap > {last_month}) AS censored"),
        )
    )
    life_table = (
        duration_counts.withColumn("tenure", explode_range("0L", "ending"))
        .groupBy("category", "tenure")
        .agg(
            F.expr("sum(churned + censored) AS at_risk"),
            F.expr("sum(if(tenure = ending, churned, 0)) AS churned"),
            F.expr("sum(if(tenure = ending, censored, 0)) AS censored"),
        )
    )
    survival = F.product(F.expr("(at_risk - churned) / at_risk"))
    return life_table.withColumn(
        "survival", survival.over(Window.partitionBy("category").orderBy("tenure"))
    )


def compute_winback_curve(activity: DataFrame, as_of: date) -> DataFrame:
    """For each churn month, count first reactivations in each later month and the cumulative share reactivated."""
    last_month = reporting_month(as_of)
    # Customers who never return are assigned to the curve's first month, where they only add to the churned count.
    winback_counts = (
        explode_months(
            active_months(activity, as_of), "first_month + 1", last_month - 1
        )
        .where("was_active AND NOT is_active")
        .groupBy("month", bitsets.next_set_bit("months", "month").alias("return_month"))
        .count()
        .selectExpr(
            "month",
            "stack(2, month + 1, count, 0L, return_month, 0L, count) AS (later, churned, returned)",
        )
        .where("later IS NOT NULL")
        .groupBy("month", "later")
        .agg(*sum_columns(["churned", "returned"]))
    )
    total_churned = running_total("churned", ["month"], "later")
    return fill_gaps(winback_counts, ["month"], "later", last_month).select(
        month_start("month").alias("churn_month"),
        F.expr("bigint(later - month) AS months_since_churn"),
        total_churned.alias("churned_customers"),
        F.col("returned").alias("returned_customers"),
        (running_total("returned", ["month"], "later") / total_churned).alias(
            "returned_share"
        ),
    )

"""Data quality checks. Each check returns the failing rows or values without modifying the data."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.functions import bitsets
from tenura.functions.dates import CALENDAR_END, CALENDAR_START, month_index
from tenura.functions.key_sets import filter_by_batch_keys
from tenura.functions.rows import count_copies, union_all
from tenura.operators.monthly import MONTHLY_KEY
from tenura.sources.schemas import (
    ACTIVITY_COLUMNS,
    CUSTOMER_DIMENSION,
    MONTHLY_FACT,
    PERIOD_FACT,
    PERIOD_KEY,
)

PERIOD_RULE = "to_date >= from_date"


def check_unique(rows: DataFrame, column: str, copies: str | None = None) -> DataFrame:
    """Return duplicate non-null values with their ``n_records`` count.

    For pre-aggregated input, ``copies`` names the column that holds each row's record count.
    """
    record_count = F.sum(copies) if copies else F.count("*")
    return (
        rows.where(F.isnotnull(column))
        .groupBy(column)
        .agg(record_count.alias("n_records"))
        .where("n_records > 1")
    )


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return rows.where(F.isnull(column))


def check_unique_combination(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their ``n_records`` count. Nulls compare as equal."""
    return (
        count_copies(rows, columns)
        .where("copies > 1")
        .withColumnRenamed("copies", "n_records")
    )


def check_unique_months(monthly: DataFrame) -> DataFrame:
    """Run ``check_unique_combination`` on customer and month without shuffling the full monthly table.

    A customer with as many distinct calendar months as rows has no duplicates, so only the rest are counted by key.
    """
    months = monthly.select(
        "customer_id", month_index("month_start_date").alias("month")
    )
    customer_stats = months.groupBy("customer_id").agg(
        F.count("*").alias("records"),
        bitsets.union_of_spans("month", "month").alias("months"),
    )
    candidates = customer_stats.where(
        F.col("records") > bitsets.count_set_bits("months")
    )
    return check_unique_combination(
        filter_by_batch_keys(monthly.select(*MONTHLY_KEY), candidates, ["customer_id"]),
        MONTHLY_KEY,
    )


def check_expression(rows: DataFrame, rule: Column | str) -> DataFrame:
    """Return the rows where ``rule`` (a Column or SQL expression) is false. Rows where it evaluates to null pass."""
    return rows.where(~(F.expr(rule) if isinstance(rule, str) else rule))


class Check(NamedTuple):
    """A named data quality check on one relation. Each row returned by ``find`` counts as one failure."""

    model: str
    name: str
    find: Callable[[DataFrame], DataFrame]


CHECKS = (
    *(
        Check(model, name, partial(check_fn, column="customer_id"))
        for model in ("stg_customers", "stg_acq_orders", CUSTOMER_DIMENSION)
        for name, check_fn in (("unique", check_unique), ("not_null", check_not_null))
    ),
    Check(
        "stg_activity", "not_null", partial(check_not_null, column="subscription_id")
    ),
    Check("stg_activity", "expression", partial(check_expression, rule=PERIOD_RULE)),
    *(
        Check(
            model, "unique_combination", partial(check_unique_combination, columns=key)
        )
        for model, key in (
            ("stg_activity", ACTIVITY_COLUMNS),
            (PERIOD_FACT, PERIOD_KEY),
        )
    ),
    Check(MONTHLY_FACT, "unique_combination", check_unique_months),
)


def run_checks(
    relations: Mapping[str, DataFrame], checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return one row per check with its failure count. The checks share one query plan, so they run in parallel."""
    results = (
        check.find(relations[check.model]).select(
            F.lit(check.model).alias("model"),
            F.lit(check.name).alias("check_name"),
            F.count("*").alias("failures"),
        )
        for check in checks
    )
    return union_all(results).withColumn("passed", F.expr("failures = 0"))


def all_passed(results: DataFrame) -> bool:
    """Return whether every check in the output of ``run_checks`` passed."""
    return results.where("NOT passed").isEmpty()


def activity_rejection_reason() -> Column:
    """Return the first row-level validation failure for an activity row, or null if there is none."""
    return (
        F.when(F.isnull("customer_id"), "null_customer")
        .when(F.isnull("subscription_id"), "null_subscription")
        .when(F.expr("from_date IS NULL OR to_date IS NULL"), "null_date")
        .when(F.expr("to_date < from_date"), "reversed_dates")
    )


def outside_calendar() -> Column:
    """Return a predicate for periods that extend outside the calendar range, such as those with placeholder dates."""
    return (F.col("from_date") < CALENDAR_START) | (F.col("to_date") > CALENDAR_END)


def validate_activity(activity: DataFrame) -> DataFrame:
    """Return the distinct activity rows with their ``copies`` count and a rejection ``reason``, null if valid."""
    reason = activity_rejection_reason().when(outside_calendar(), "outside_calendar")
    return count_copies(activity, ACTIVITY_COLUMNS).withColumn("reason", reason)


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the deduplicated rows that passed validation."""
    return validated.where("reason IS NULL").select(*ACTIVITY_COLUMNS)


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return invalid rows and duplicates of valid rows, with the rejection reason and count."""
    return validated.selectExpr(
        *ACTIVITY_COLUMNS,
        "coalesce(reason, 'duplicate') AS reason",
        "if(reason IS NULL, copies - 1, copies) AS rejected_copies",
    ).where("rejected_copies > 0")

"""Answers from sketches and samples, for questions that are asked often and can bear a small, known error."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions import bitsets
from tenura.functions.dates import (
    GRAIN_LABELS,
    day_index_to_date,
    month_start,
    validate_calendar_date,
    reporting_month,
)
from tenura.operators.coverage import (
    active_months,
    drop_null_customer_ids,
    explode_months,
    compute_active_spells,
)
from tenura.operators.dimensions import deduplicate_customer_labels
from tenura.sources.schemas import COUNTRY

# 2^14 registers: a sketch takes at most 16 KB and has a standard error of 0.8%.
SKETCH_PRECISION = 14
# Percentiles are off by at most 1 / accuracy in rank.
PERCENTILE_ACCURACY = 1_000


def build_monthly_sketches(
    activity: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """A HyperLogLog sketch of the active customers of each month and country."""
    located = active_months(activity, as_of).join(
        deduplicate_customer_labels(customers, COUNTRY), "customer_id", "left"
    )
    return (
        explode_months(located, "first_month", reporting_month(as_of))
        .where("is_active")
        .groupBy("month", COUNTRY)
        .agg(F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("sketch"))
        .select(month_start("month").alias("month_start_date"), COUNTRY, "sketch")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Distinct active customers per country for every month, quarter and year, by merging the monthly sketches."""
    return (
        sketches.withColumn("grain", F.explode(F.lit(list(GRAIN_LABELS))))
        .groupBy(
            "grain", F.expr("trunc(month_start_date, grain) AS period_start"), COUNTRY
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_estimate"))
    )


def compute_month_overlap(activity: DataFrame, as_of: date) -> DataFrame:
    """For every two months with active customers, how many were active in the earlier one and in both.

    Customers with the same months are counted together, and each base month adds up their 0/1 vectors over all
    months. No pairs of months are formed before the final table. The exact base count needs the shuffle by customer
    anyway, so this costs no more than intersecting sketches, and its only error is floating-point rounding.
    """
    last = reporting_month(as_of)
    patterns = (
        active_months(activity, as_of)
        .groupBy("first_month", "months")
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "flags", array_to_vector(bitsets.to_indicator_array("months", last + 1))
        )
    )
    bases = (
        explode_months(patterns, "first_month", last)
        .where("is_active")
        .groupBy("month")
        .agg(
            F.sum("customers").alias("base_customers"),
            vector_to_array(Summarizer.sum(F.col("flags"), F.col("customers"))).alias(
                "shared"
            ),
        )
    )
    return (
        bases.withColumn("months_in_use", F.expr("collect_list(month) OVER ()"))
        .selectExpr("*", "posexplode(shared) AS (later, customers)")
        .where("later > month AND array_contains(months_in_use, later)")
        .select(
            month_start("month").alias("base_month"),
            month_start("later").alias("later_month"),
            "base_customers",
            F.expr("least(bigint(round(customers)), base_customers) AS both_estimate"),
        )
    )


def compute_lifetime_quantiles(
    activity: DataFrame,
    as_of: date,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Percentiles of customers' active days through ``as_of``, per year of their first active day."""
    lifetimes = (
        compute_active_spells(activity, last_day=validate_calendar_date(as_of))
        .groupBy("customer_id")
        .agg(
            F.year(day_index_to_date(F.min("lo"))).cast("long").alias("join_year"),
            F.expr("sum(hi - lo + 1) AS lifetime"),
        )
    )
    quantiles = F.percentile_approx(
        "lifetime", [level / 100 for level in percentiles], PERCENTILE_ACCURACY
    )
    return (
        lifetimes.groupBy("join_year")
        .agg(F.count("*").alias("customers"), quantiles.alias("quantiles"))
        .withColumn("percentiles", F.lit(list(percentiles)).cast("array<bigint>"))
        .selectExpr(
            "*",
            "inline(arrays_zip(percentiles, quantiles)) AS (percentile, lifetime_days)",
        )
        .select("join_year", "percentile", "customers", "lifetime_days")
    )


def find_heavy_hitters(activity: DataFrame, min_share: float = 0.002) -> DataFrame:
    """The customers that hold at least ``min_share`` of the activity rows, without shuffling by customer.

    A frequent-items summary names a superset of at most 2 / ``min_share`` candidates, and Spark accepts no share
    that would make them more than 10,000. A second scan counts those and lumps all other rows together.
    """
    ids = drop_null_customer_ids(activity).select("customer_id")
    summary = ids.stat.freqItems(["customer_id"], min_share / 2)
    candidates = summary.selectExpr("explode(customer_id_freqItems) AS candidate")
    return (
        ids.join(F.broadcast(candidates), F.expr("customer_id = candidate"), "left")
        .groupBy(F.col("candidate").alias("customer_id"))
        .agg(F.count("*").alias("rows_estimate"))
        .withColumn("total_rows", F.expr("sum(rows_estimate) OVER ()"))
        .where(
            F.isnotnull("customer_id")
            & (F.expr("rows_estimate / total_rows") >= min_share)
        )
    )


def sample_customers(rows: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """All rows of a random share of the customers. A hash of the id decides, so every run picks the same ones."""
    if not 0 < fraction <= 1:
        raise ValueError(f"a sample is a fraction above 0 and up to 1, not {fraction}")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "customer_id"), 11) / float(
        2**53
    )
    return drop_null_customer_ids(rows).where(draw < fraction)


def estimate_cohort_retention(
    activity: DataFrame,
    as_of: date,
    fraction: float = 0.1,
    max_tenure: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Yearly cohort curves from a sample of customers, which is drawn at the scan, before any shuffle."""
    customers = active_months(
        sample_customers(activity, fraction, seed), as_of
    ).withColumn("cohort_year", F.year(month_start("first_month")).cast("long"))
    return (
        explode_months(
            customers,
            "first_month",
            f"least(first_month + {max_tenure:d}, {reporting_month(as_of)})",
        )
        .groupBy("cohort_year", F.expr("bigint(month - first_month) AS tenure"))
        .agg(
            F.count("*").alias("sampled_customers"),
            F.expr("count_if(is_active) / count(*) * 100 AS retention_pct"),
        )
    )

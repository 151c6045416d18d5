"""Select customer audiences for campaigns."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.dates import day_index_to_date
from tenura.operators.coverage import compute_active_spells
from tenura.operators.dimensions import deduplicate_customer_labels
from tenura.sources.schemas import COUNTRY

# Rank each country within this many salt buckets first, so that the largest isn't sorted by a single task.
RANKING_SALT_BUCKETS = 256


def select_winback_audience(
    activity: DataFrame, customers: DataFrame, as_of: date, size: int = 100
) -> DataFrame:
    """Return the top ``size`` lapsed customers per country by active days, breaking ties by most recent activity."""
    lapsed = (
        compute_active_spells(activity)
        .groupBy("customer_id")
        .agg(
            F.expr("sum(hi - lo + 1) AS active_days"),
            day_index_to_date(F.max("hi")).alias("last_active_day"),
        )
        .where(F.col("last_active_day") < as_of)
        .join(deduplicate_customer_labels(customers, COUNTRY), "customer_id")
    )
    candidates = _top_n_by_loyalty(
        lapsed, size, COUNTRY, F.pmod(F.xxhash64("customer_id"), RANKING_SALT_BUCKETS)
    )
    return _top_n_by_loyalty(candidates, size, COUNTRY).selectExpr(
        "customer_id",
        COUNTRY,
        "bigint(rank) AS audience_rank",
        "active_days",
        "last_active_day",
    )


def _top_n_by_loyalty(lapsed: DataFrame, n: int, *keys: Column | str) -> DataFrame:
    loyalty_window = Window.partitionBy(*keys).orderBy(
        F.desc("active_days"), F.desc("last_active_day"), "customer_id"
    )
    return lapsed.withColumn("rank", F.row_number().over(loyalty_window)).where(
        F.col("rank") <= n
    )

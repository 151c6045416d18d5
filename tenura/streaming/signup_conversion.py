"""Match each sign-up to the first subscription that follows within a week.

Either side can arrive first or arbitrarily late, so a watermarked stream-stream join would drop matches, and any join
would produce the cross product of a customer's sign-ups and subscriptions. Instead, both feeds are stored in one event
table, and each sign-up is matched to the next subscription in its customer's timeline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.intervals import build_date_range_filter
from tenura.functions.key_sets import filter_by_batch_keys
from tenura.functions.ordering import OrderedGroups
from tenura.sources.scratch import materialize
from tenura.sources.warehouse import Warehouse
from tenura.streaming.runner import Flow

EVENTS = "conversion_events"
CONVERSIONS = "signup_conversions"
CONVERSION_DAYS = 7
CONVERSION_WINDOW = f"INTERVAL {24 * CONVERSION_DAYS} HOURS"

_EVENT_KEY = ("customer_id", "changed_at")
_SCHEMA = "customer_id bigint, signup_at timestamp_ntz, converted_at timestamp_ntz, converted boolean"


def flows(
    store: Warehouse, customer_feed: DataFrame, activity_feed: DataFrame
) -> list[Flow]:
    """Build a flow that appends each batch's events and recomputes conversions for the sign-ups they could affect.

    Events are stored sorted by date, so only the dates around the batch's date range are scanned.
    """
    signups = customer_feed.where("change_type = 'insert'").selectExpr(
        *_EVENT_KEY, "false AS subscribes"
    )
    subscriptions = activity_feed.where("from_date <= to_date").selectExpr(
        *_EVENT_KEY, "true AS subscribes"
    )

    def apply_batch(batch_df: DataFrame, batch_name: str) -> None:
        incoming = materialize(
            batch_df.distinct().withColumn("changed_on", F.to_date("changed_at")),
            store.spark,
        )
        store.append(EVENTS, incoming, batch_name, order_by=["changed_on"])
        events_in_range = store.read(EVENTS).where(
            build_date_range_filter(
                incoming, "changed_on", CONVERSION_DAYS, CONVERSION_DAYS
            )
        )
        candidate_signups = events_in_range.where("NOT subscribes").where(
            build_date_range_filter(incoming, "changed_on", before=CONVERSION_DAYS)
        )
        affected_signups = materialize(
            filter_by_batch_keys(candidate_signups, incoming, ["customer_id"])
        )
        candidate_subscriptions = filter_by_batch_keys(
            events_in_range.where("subscribes"), affected_signups, ["customer_id"]
        )
        store.upsert(
            CONVERSIONS,
            match_signups(affected_signups.union(candidate_subscriptions)),
            ["customer_id", "signup_at"],
            batch_name,
        )

    return [Flow(CONVERSIONS, signups.unionByName(subscriptions).dropna(), apply_batch)]


def result(store: Warehouse) -> DataFrame:
    """Return all sign-ups so far. Those still in their conversion window count as unconverted until a match arrives."""
    return store.read(CONVERSIONS, _SCHEMA)


def match_signups(events: DataFrame) -> DataFrame:
    """Match each sign-up to the customer's first subscription between the sign-up time and a week later, inclusive."""
    timeline = events.select(*_EVENT_KEY, "subscribes").distinct()
    return (
        OrderedGroups.of(timeline, ["customer_id"], ["changed_at", "subscribes"])
        .with_next("subscribed_at", F.expr("if(subscribes, changed_at, NULL)"))
        .rows.where("NOT subscribes")
        .selectExpr(
            "customer_id",
            "changed_at AS signup_at",
            f"if(subscribed_at <= changed_at + {CONVERSION_WINDOW}, subscribed_at, NULL) AS converted_at",
        )
        .withColumn("converted", F.isnotnull("converted_at"))
    )

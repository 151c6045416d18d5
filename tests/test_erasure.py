"""Test row counts in the customer erasure ledger."""

import re

import pytest

from tenura.functions.key_sets import KeySet
from tenura.functions.rows import create_local_df
from tenura.operators.erasure import build_erasure_ledger
from tenura.sources.scratch import materialize
from tests.support import collect_multiset, get_physical_plan


def create_customer_ids_df(spark, ids):
    return materialize(
        create_local_df(
            spark, [(customer_id,) for customer_id in ids], "customer_id bigint"
        )
    )


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_ledger_filters_to_erased_customers_before_counting_per_customer(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tenura.functions.rows.MAX_BROADCAST_ROWS", broadcast_rows)
    erased_keys = KeySet.of(
        create_customer_ids_df(spark, [1, 2, 900, None]), ["customer_id"]
    )
    tables = {
        "mixed": [1, 1, None, None, *range(100)],
        "untouched": [5, 5],
        "empty": [],
    }
    ledger_df = build_erasure_ledger(
        {name: create_customer_ids_df(spark, ids) for name, ids in tables.items()},
        erased_keys,
    )
    _, *count_subplans = re.split(
        r"keys=\[customer_id#\w+\], functions=\[partial_count",
        get_physical_plan(ledger_df),
    )
    assert count_subplans and all(
        "BroadcastHashJoin" in subplan.partition("FileScan")[0]
        for subplan in count_subplans
    )
    assert collect_multiset(ledger_df) == collect_multiset(
        [("mixed", 104, 100, 2), ("untouched", 2, 2, 0), ("empty", 0, 0, 0)]
    )

"""Test that the monthly table's uniqueness check finds every duplicate key and aggregates only candidate rows."""

from datetime import date
from unittest import mock

from tenura.functions.rows import create_local_df
from tenura.operators import quality
from tenura.sources.schemas import MONTHLY_FACT
from tests.support import collect_multiset


def test_uniqueness_check_counts_only_customers_with_possible_duplicates(spark):
    may, epoch = date(2024, 5, 1), date(1970, 1, 1)
    unique_rows = [
        (0, date(year, month, 1))
        for year in range(2015, 2030)
        for month in range(1, 13)
    ]
    duplicate_keys = [(1, may), (None, may), (2, None), (None, None), (3, epoch)]
    candidate_rows = [
        *duplicate_keys * 2,
        (1, date(2024, 6, 1)),
        (4, may),
        (4, date(2024, 5, 2)),
        (5, epoch),
    ]
    df = create_local_df(
        spark, unique_rows + candidate_rows, "customer_id bigint, month_start_date date"
    )
    (check,) = (check for check in quality.CHECKS if check.model == MONTHLY_FACT)
    with mock.patch.object(
        quality, "count_copies", wraps=quality.count_copies
    ) as count_copies_spy:
        assert collect_multiset(check.find(df)) == collect_multiset(
            [(*key, 2) for key in duplicate_keys]
        )
    assert collect_multiset(count_copies_spy.call_args.args[0]) == collect_multiset(
        candidate_rows
    )

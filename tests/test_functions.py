"""Test the shared helper functions against pure-Python reference implementations."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tenura.functions import bitsets, dates, day_sets
from tenura.functions.graphs import connected_components
from tenura.functions.intervals import explode_range, fill_gaps, merge_intervals
from tenura.functions.ordering import OrderedGroups
from tenura.functions.rows import COPIES_PER_PIECE, expand_copies, create_local_df
from tests.support import collect_multiset, session_settings, collect_tuples


def make_random_spans(seed, num_keys, min_start, max_start, max_length):
    rng = random.Random(seed)
    starts = [
        (rng.randrange(num_keys), rng.randint(min_start, max_start))
        for _ in range(num_keys * 4)
    ]
    return [
        (key, lo, lo + rng.randint(0, rng.choice([1, max_length])))
        for key, lo in starts
    ]


def expand_spans_by_key(spans, valid_range):
    members = {}
    for key, lo, hi in spans:
        members.setdefault(key, set()).update(
            point for point in range(lo, hi + 1) if point in valid_range
        )
    return members


def find_consecutive_runs(members):
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(members)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], run[-1][1]) for run in runs]


def test_bitset_operations_match_python_sets(spark):
    spans = make_random_spans(1, 300, -20, 200, 70) + [
        (-1, 9, 3),
        (-2, 0, 179),
        (-3, 61, 62),
    ]
    df = create_local_df(
        spark, [*spans, (-1, None, 5), (-1, 5, None)], "key int, lo int, hi int"
    )
    bitsets_df = df.groupBy("key").agg(
        bitsets.union_of_spans("lo", "hi").alias("members")
    )
    positions = [-62, -1, 0, 61, 62, 124, 179, 180, 500]
    result_df = bitsets_df.select(
        "key",
        bitsets.count_set_bits("members"),
        bitsets.count_set_bits("members", 70),
        bitsets.count_runs("members"),
        bitsets.next_set_bit("members", "60"),
        bitsets.next_clear_bit("members", "60"),
        bitsets.last_set_bit("members"),
        bitsets.to_indicator_array("members", 130),
        F.array(
            *(bitsets.contains("members", str(position)) for position in positions)
        ),
    )
    expected = expand_spans_by_key(spans, range(180))
    assert result_df.count() == len(expected)
    for key, *actual in result_df.collect():
        members = expected[key]
        assert actual == [
            len(members),
            len(members & set(range(70))),
            len(find_consecutive_runs(members)),
            min(members - set(range(60)), default=None),
            min(set(range(60, 181)) - members),
            max(members, default=None),
            [float(point in members) for point in range(130)],
            [position in members for position in positions],
        ]


def test_day_sets_count_days_per_month(spark):
    def index_to_date(index):
        return dates.CALENDAR_START + timedelta(index)

    spans = make_random_spans(2, 60, -400, 5800, 900)
    df = create_local_df(
        spark,
        [(key, index_to_date(lo), index_to_date(hi)) for key, lo, hi in spans],
        "key int, lo date, hi date",
    )
    months_df = day_sets.collect_days(df, ["key"], "lo", "hi").withColumn(
        "month", explode_range(-1, 180)
    )
    day_counts_df = months_df.where(day_sets.overlaps_month("days", "month")).select(
        "key", "month", day_sets.days_in_month("days", "month")
    )
    days_by_key = expand_spans_by_key(
        spans, range(dates.date_to_day_index(dates.CALENDAR_END) + 1)
    )
    expected = collect_multiset(
        [
            (key, dates.date_to_month_index(index_to_date(day)))
            for key, days in days_by_key.items()
            for day in days
        ]
    )
    assert {
        (key, month): days for key, month, days in day_counts_df.collect()
    } == expected


def test_intervals_merge_into_maximal_runs(spark):
    spans = make_random_spans(3, 200, 0, 40, 12)
    expected = []
    for key, members in expand_spans_by_key(spans, range(100)).items():
        runs = [(None, None), *find_consecutive_runs(members), (None, None)]
        expected += [
            (key, *runs[n], n, runs[n - 1][1], runs[n + 1][0])
            for n in range(1, len(runs) - 1)
        ]
    assert collect_multiset(
        merge_intervals(
            create_local_df(spark, spans, "key int, lo int, hi int"), ["key"]
        )
    ) == collect_multiset(expected)


def test_fill_gaps_zero_fills_through_upper_bound(spark):
    counts = [("a", 1, 5), ("a", 3, 6), ("a", 9, 7), (None, 4, 1), ("c", 5, 2)]
    dense_df = fill_gaps(
        create_local_df(spark, counts, "key string, t int, n int"), ["key"], "t", 4
    )
    assert collect_multiset(dense_df) == collect_multiset(
        [("a", 1, 5), ("a", 2, 0), ("a", 3, 6), ("a", 4, 0), (None, 4, 1)]
    )


def test_expand_copies_is_exact_at_chunk_boundaries(spark):
    copies = {
        1: 1,
        2: COPIES_PER_PIECE,
        3: COPIES_PER_PIECE + 1,
        4: 30 * COPIES_PER_PIECE - 1,
    }
    expanded_df = expand_copies(
        create_local_df(spark, list(copies.items()), "id int, copies bigint"), ["id"]
    )
    assert dict(expanded_df.groupBy("id").count().collect()) == copies


@pytest.mark.parametrize("partitions", [1, 7, 100])
def test_ordered_groups_match_native_window_functions(spark, partitions):
    rng = random.Random(4)
    rows = [
        (key, t, rng.choice([None, None, t]))
        for key in (None, 1, 2)
        for t in [None, *rng.sample(range(200), 60)]
    ]
    df = create_local_df(spark, rows, "key int, t int, value int")
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        groups = OrderedGroups.of(df, ["key"], ["t"])
    assert (
        max(collect_multiset(groups.sliced.select("slice")).values())
        <= len(rows) ** 0.5 + 1
    )
    result_df = (
        groups.with_previous("before", "value")
        .with_next("after", "value")
        .with_row_number("number")
        .rows
    )
    expected_df = df.selectExpr(
        "*",
        "lag(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY t)",
        "lead(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY t)",
        "row_number() OVER (PARTITION BY key ORDER BY t)",
    )
    assert collect_multiset(result_df) == collect_multiset(expected_df)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-1, -1)]
    labels = collect_tuples(
        connected_components(
            create_local_df(
                spark, chain + star + cycle, "node bigint, neighbour bigint"
            )
        )
    )
    components = {
        label: sorted(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert sorted(components.values()) == [
        [-3, -2, -1],
        list(range(301)),
        list(range(1000, 1200)),
    ]


def test_rejects_invalid_dates_and_unknown_grains():
    with pytest.raises(ValueError, match="outside the reporting calendar"):
        dates.reporting_month(date(2030, 1, 1))
    with pytest.raises(ValueError, match="last day of a month"):
        dates.cutoff_month(date(2024, 2, 28))
    with pytest.raises(ValueError, match="grain"):
        dates.validate_grain("week")
    assert (
        dates.last_complete_month(date(2024, 2, 29))
        == dates.last_complete_month(date(2024, 3, 30))
        == 109
    )

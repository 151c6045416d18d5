"""Small input tables for tests. All data, including malformed strings and CSV lines, is synthetic."""

import random
from datetime import date, datetime, timedelta

day = date.fromisoformat

COUNTRIES = ["Aldermoor"] * 4 + [
    "Brevia",
    "Brevia",
    "São Veludo",
    "São Veludo",
    "Drusk, Republic of",
]
COUNTRIES += [" aldermoor", "", "NULL", 'The "Isles"\\', "Ｚed", "\U0001f3dd", None]
CATEGORIES = [
    "Paid Search",
    "Paid Social",
    "Referral",
    "Referral",
    "Partners, Retail",
    "referral ",
    "",
    None,
]
EXTREME_DAYS = [
    day(text)
    for text in ("0001-01-01", "1970-01-01", "2014-12-31", "2015-01-01", "2029-12-31")
]
EXTREME_DAYS += [day(text) for text in ("2030-01-01", "2099-12-31", "9999-12-31")]
EDGE_DAYS = [
    day(text)
    for text in (
        "2020-02-29",
        "2020-03-01",
        "2023-07-24",
        "2023-12-31",
        "2024-01-01",
        "2024-06-30",
    )
]
EDGE_DAYS += [
    day(text)
    for text in ("2024-07-23", "2024-07-24", "2024-07-25", "2024-07-31", "2024-08-01")
]
MALFORMED_LINES = [
    '1,"open',
    '"1"x,2',
    "1",
    "1,2,3,4,5",
    " ",
    "x,y",
    "9223372036854775808,2,,",
    "1,2,2023-02-29,",
]


def make_worked_example():
    """Return a sample dataset small enough to verify monthly results by hand."""
    periods = [
        (1, 10, "2024-01-15", "2024-02-10"),
        (1, 10, "2024-01-15", "2024-02-14"),
        (1, 10, "2024-02-15", "2024-03-14"),
        (1, 11, "2024-02-01", "2024-02-20"),
        (2, 20, "2024-01-31", "2024-01-31"),
        (2, 20, "2024-03-01", "2024-03-31"),
        (2, 21, "2024-07-10", "2024-08-09"),
        (3, 30, "2024-05-01", "2024-05-01"),
        (3, 30, "2024-06-30", "2024-07-24"),
        (5, 50, "2024-05-01", "2024-07-23"),
        (6, 60, "2024-08-05", "2024-08-16"),
        (7, 70, "2024-07-28", "2024-08-16"),
        (9, 90, "2024-06-01", "2024-06-30"),
    ]
    return {
        "customers": [
            (1, "UK"),
            (2, "UK"),
            (3, "BR"),
            (4, "BR"),
            (5, None),
            (6, "UK"),
            (7, "UK"),
        ],
        "acq_orders": [
            (1, "Search"),
            (2, "Social"),
            (3, "Search"),
            (6, "Social"),
            (7, "Search"),
            (9, "Search"),
        ],
        "activity": [
            (customer_id, subscription_id, day(start), day(end))
            for customer_id, subscription_id, start, end in periods
        ],
    }


def make_edge_case_tables(seed):
    """Generate all input tables with frequent nulls, duplicates, ties and boundary values."""
    rng = random.Random(seed)
    customer_ids = [*range(60), 7, 7, 7, 7, 7, -1, 2**63 - 1, -(2**63), None, None]
    activity = _make_periods(rng, customer_ids[5:], 330, day("2021-11-01"), 1050)
    activity += [
        (200 + i, 900 + i, start, start)
        for i, start in enumerate(EDGE_DAYS + EXTREME_DAYS)
    ]
    tables = {
        "customers": _make_labels(rng, customer_ids, COUNTRIES, 100),
        "acq_orders": _make_labels(rng, customer_ids, CATEGORIES, 100),
        "activity": activity,
        "activity_feed": _make_activity_feed(rng, customer_ids, activity),
        "customer_feed": _make_customer_feed(rng, [*customer_ids[::2], 100, 101]),
        "export_lines": _make_export_lines(rng, customer_ids),
        "report_requests": _make_requests(rng),
        "country_markets": [
            ("Aldermoor", "West"),
            ("Brevia", "West"),
            ("São Veludo", None),
            ("", "East"),
            ("X", "Y"),
        ],
    }
    return tables | {
        "period_prices": _make_prices(
            rng, [*activity, *(row[3:] for row in tables["activity_feed"])]
        )
    }


def _make_prices(rng, periods):
    keys = [row[:3] for row in periods if rng.random() < 0.95] + [
        (1, 999, day("2024-01-01"))
    ] * 2
    terms = [1] * 12 + [3, 3, 12, 0, None]
    cents = [0, 1, 999, 999, 999, 1500, 2999, 10**15 + 1, -5, None]
    return [
        (*key, rng.choice([1] * 9 + [2, 2, None]), rng.choice(terms), rng.choice(cents))
        for key in keys
    ]


def _make_labels(rng, customer_ids, labels, num_rows):
    rows = [(rng.choice(customer_ids), rng.choice(labels)) for _ in range(num_rows)]
    return rows + rng.sample(rows, num_rows // 10)


def _make_periods(rng, customer_ids, min_rows, base_date, span_days):
    def maybe_inject_edge_case(original_date):
        return rng.choices(
            [original_date, rng.choice(EDGE_DAYS), rng.choice(EXTREME_DAYS), None],
            [88, 7, 2, 3],
        )[0]

    periods = []
    while len(periods) < min_rows:
        customer_id = rng.choice(customer_ids)
        start = base_date + timedelta(rng.randrange(span_days))
        subscription_id = rng.randrange(400)
        for _ in range(rng.randint(1, 5)):
            end = start + timedelta(rng.choice([-3, 0, 6, 13, 27, 29, 30, 89]))
            row = (
                customer_id,
                subscription_id if rng.random() > 0.04 else None,
                maybe_inject_edge_case(start),
                maybe_inject_edge_case(end),
            )
            periods += [row] * rng.choice([1, 1, 1, 1, 2]) + [
                (*row[:3], end + timedelta(2))
            ] * (rng.random() < 0.15)
            start = end + timedelta(
                rng.choice([-2, 0, 1, 1, 1, 2, 7, 8, 9, 31, 32, 62])
            )
            subscription_id = rng.choice(
                [subscription_id, subscription_id, rng.randrange(400)]
            )
    return periods


def _make_timestamp(rng):
    """Sample a timestamp from a coarse grid to produce ties, including a month boundary and a daylight saving gap."""
    grid_timestamp = datetime(2024, 8, 18) + timedelta(
        hours=84 * rng.randrange(26), microseconds=rng.choice([-1, 0, 0, 1])
    )
    return rng.choices(
        [grid_timestamp, datetime(2024, 10, 1), datetime(2024, 10, 6, 2, 15)], [9, 1, 1]
    )[0]


def _numbered(rng, rows):
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(10_000), len(rows)), rows)
    ]


def _make_activity_feed(rng, customer_ids, activity):
    events = []
    for row in _make_periods(
        rng, [*customer_ids[:30], 100, None], 200, day("2024-06-15"), 130
    ) + rng.sample(activity, 15):
        event_time = _make_timestamp(rng)
        for _ in range(rng.choice([1, 1, 1, 2])):
            delay = timedelta(
                hours=rng.choice([-200, 0, 0, 1, 72, 72, 100]),
                microseconds=rng.choice([0, 0, 1]),
            )
            events.append(
                (event_time + delay, event_time if rng.random() > 0.05 else None, *row)
            )
    late_events = [
        (_make_timestamp(rng), datetime(2020, 1, 1), *row)
        for row in _make_periods(rng, customer_ids, 30, day("2020-01-01"), 1500)
    ]
    return _numbered(rng, events + late_events)


def _make_customer_feed(rng, customer_ids):
    operations = [
        "insert",
        "insert",
        "update",
        "update",
        "update",
        "delete",
        "delete",
        "UPDATE",
        None,
    ]
    changes = [
        (
            _make_timestamp(rng),
            _make_timestamp(rng) if rng.random() > 0.05 else None,
            rng.choice(operations),
            *customer_row,
        )
        for customer_row in _make_labels(
            rng, customer_ids, COUNTRIES[:6] + [None, None], 220
        )
    ]
    return _numbered(rng, changes + rng.sample(changes, 15))


def format_csv_line(rng, values):
    """Format a record as a CSV line, quoting fields where required and at random elsewhere."""
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if field.startswith('"') or "," in field or rng.random() < 0.2
            else field
        )
        for field in fields
    )


def _make_export_lines(rng, customer_ids):
    records = {
        "customers.csv": _make_labels(rng, customer_ids, COUNTRIES, 30),
        "activity.csv": _make_periods(rng, customer_ids, 60, day("2023-06-01"), 400),
        "acq_orders.csv": _make_labels(rng, customer_ids, CATEGORIES, 30),
        "notes.txt": [("ignored",)],
    }
    # One (missing files, files with malformed lines) pair per export.
    scenarios = [
        ([], ["activity.csv"]),
        ([], []),
        (["activity.csv"], []),
        ([], []),
        (list(records)[:3], []),
        ([], records),
    ]
    lines = []
    for week, (missing_files, malformed_files) in enumerate(scenarios):
        for name in (name for name in records if name not in missing_files):
            file_lines = [
                format_csv_line(rng, row)
                for row in records[name]
                if rng.random() < 0.85
            ] + [""]
            file_lines += MALFORMED_LINES * (name in malformed_files)
            for chunk in range(2):
                for line_number, text in enumerate(
                    [rng.choice(["﻿id,text", "", "1,2"]), *file_lines[chunk::2]], 1
                ):
                    lines.append(
                        (
                            day("2024-07-05") + timedelta(weeks=week),
                            name,
                            chunk,
                            line_number,
                            text,
                        )
                    )
    return _numbered(rng, lines)


def _make_requests(rng):
    def sample_date_range():
        start = rng.choice(["1900-01-01", "2015-01-01", "2022-06-15"])
        end = rng.choice(["2024-07-01", "2023-03-01"])
        return (day(start), day(end)) if rng.random() < 0.95 else (day(end), day(start))

    return [
        (
            request_id,
            rng.choice([[], [], [None], rng.choices(COUNTRIES, k=5)]),
            rng.choice([[], rng.choices(CATEGORIES, k=4)]),
            *sample_date_range(),
            *sample_date_range(),
            rng.choice(["Year", "Quarter", "Month"] * 2 + ["year", "Week"]),
            rng.choice([0, 6, 48, 600]),
            rng.choice(
                [
                    None,
                    None,
                    None,
                    [],
                    ["2022", "1970", "2022-Q3", "2023-01", "2022", None],
                ]
            ),
        )
        for request_id in range(40)
    ]

"""Validate models against holdout months and reference implementations, and check for data leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tenura.plans import checking, modelling
from tenura.plans.defaults import HALF_YEAR_AGO, QUARTER_AGO, YEAR_AGO
from tenura.plans.specifications import render_specification
from tenura.sources.schemas import CATEGORY, COUNTRY
from tenura.sources.warehouse import Warehouse
from tests.samples import day
from tests.support import (
    assert_same_table,
    collect_multiset,
    nearly,
    sql,
    collect_tuples,
    write_source,
)

CUSTOMER_DAYS_SQL = f"({render_specification('known_customer_days')})"
MONTH_STATES_SQL = f"({render_specification('customer_month_states')})"
MONTHLY_ACTIVITY_SQL = f"({render_specification('monthly_activity')})"

# Maps each job to (cutoff, (prediction column, upper bound), SQL for the expected values of all other columns).
PREDICTION_CASES = {
    modelling.churn_prediction: (
        QUARTER_AGO,
        ("churn_probability", 1),
        f"""SELECT customer_id, NOT bool_and(is_active) AS churned FROM {MONTH_STATES_SQL}
            WHERE month_start_date BETWEEN '2024-03-01' AND '2024-06-01'
            GROUP BY ALL HAVING bool_or(is_active AND month_start_date = '2024-03-01')""",
    ),
    modelling.winback_prediction: (
        QUARTER_AGO,
        ("return_probability", 1),
        f"""SELECT customer_id, bool_or(is_active) AS returned FROM {MONTH_STATES_SQL}
            WHERE month_start_date BETWEEN '2024-03-01' AND '2024-06-01'
            GROUP BY ALL HAVING bool_or(NOT is_active AND month_start_date = '2024-03-01')""",
    ),
    modelling.lifetime_days_prediction: (
        YEAR_AGO,
        ("predicted_days", 366),
        f"""SELECT customer_id, count(*) FILTER (date_day BETWEEN '2023-07-01' AND '2024-06-30') AS actual_days
            FROM {CUSTOMER_DAYS_SQL} GROUP BY ALL HAVING min(date_day) <= '2023-06-30'""",
    ),
    modelling.cohort_curve_forecast: (
        YEAR_AGO,
        ("predicted_pct", 100),
        f"""SELECT first_month AS cohort_month, month_start_date, count(*) AS cohort_size,
                   avg(is_active::INT) * 100 AS actual_pct
            FROM {MONTH_STATES_SQL}
            WHERE first_month BETWEEN '2023-01-01' AND '2023-06-01'
              AND month_start_date BETWEEN '2023-07-01' AND '2024-06-01'
            GROUP BY ALL""",
    ),
    modelling.active_customers_forecast: (
        HALF_YEAR_AGO,
        ("predicted_customers", np.inf),
        f"""SELECT customer_country, month_start_date, count(*) FILTER (is_active) AS actual_customers
            FROM {MONTH_STATES_SQL} LEFT JOIN ({render_specification("customer_countries")}) USING (customer_id)
            WHERE month_start_date BETWEEN '2023-12-01' AND '2024-06-01'
            GROUP BY customer_country, month_start_date
            QUALIFY year(month_start_date) = 2024
                AND bool_or(year(month_start_date) = 2023 AND actual_customers > 0)
                    OVER (PARTITION BY customer_country)""",
    ),
}


def run_and_check_prediction(spark, job, source, target=None):
    """Run a prediction job, validate its rows, actuals and prediction range, and return the sorted result."""
    _, (prediction_col, upper_bound), query = PREDICTION_CASES[job]
    result = job(spark, source, target).toArrow()
    actuals = result.drop_columns(prediction_col)
    assert_same_table(actuals, sql(source, query))
    result_pdf = result.sort_by(
        [(name, "ascending") for name in actuals.schema.names]
    ).to_pandas()
    assert result_pdf[prediction_col].between(0, upper_bound).all()
    return result_pdf


def read_quality_metrics(spark, job, target):
    return dict(
        Warehouse(spark, target)
        .read(f"{job.__name__}_quality")
        .drop("method")
        .collect()
    )


@pytest.mark.parametrize("job", PREDICTION_CASES)
@pytest.mark.parametrize("tables", ["example", "empty"])
def test_predictions_handle_little_or_no_history(spark, request, job, tables):
    run_and_check_prediction(spark, job, request.getfixturevalue(tables))


@pytest.mark.parametrize("job", PREDICTION_CASES)
@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, request, tmp_path, job, tables
):
    source = request.getfixturevalue(tables)
    cutoff, (prediction_col, _), _ = PREDICTION_CASES[job]
    history_sql = f"""SELECT * REPLACE (if(to_date > '{cutoff}', '{cutoff}', to_date) AS to_date)
               FROM activity WHERE from_date <= '{cutoff}' ORDER BY to_date"""
    queries = {
        "activity": history_sql,
        "customers": "FROM customers",
        "acq_orders": "FROM acq_orders",
    }
    truncated_source = write_source(
        tmp_path,
        **{
            table: collect_tuples(sql(source, query))
            for table, query in queries.items()
        },
    )
    np.testing.assert_allclose(
        run_and_check_prediction(spark, job, truncated_source)[prediction_col],
        run_and_check_prediction(spark, job, source)[prediction_col],
        atol=1e-8,
    )


@pytest.mark.parametrize(
    ("job", "least_auc", "most_bias"),
    [
        (modelling.churn_prediction, 0.68, 0.06),
        (modelling.winback_prediction, 0.80, 0.025),
    ],
)
@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_probabilities_meet_auc_and_calibration_thresholds(
    spark, request, tables, target, job, least_auc, most_bias
):
    _, scores, labels = (
        column
        for _, column in run_and_check_prediction(
            spark, job, request.getfixturevalue(tables), target
        ).items()
    )
    auc = (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert auc >= least_auc
    assert abs(scores.mean() - labels.mean()) <= most_bias
    assert read_quality_metrics(spark, job, target)["roc_auc"] == pytest.approx(
        auc, abs=1e-12
    )


def test_churn_model_fits_separate_effect_per_country(spark, tmp_path, target):
    countries = [f"country {i}" for i in range(600)]
    churned_rows = [
        (i, i, day("2023-01-01"), day("2023-12-31")) for i in range(0, 600, 2)
    ]
    retained_rows = [
        (1000 + i, i, day("2023-01-01"), day("2024-12-31")) for i in range(600)
    ]
    customers = [(row[0], countries[row[1]]) for row in churned_rows + retained_rows]
    source = write_source(
        tmp_path, activity=churned_rows + retained_rows, customers=customers
    )
    risk = run_and_check_prediction(
        spark, modelling.churn_prediction, source, target
    ).churn_probability
    assert risk[::2].min() > risk[1::2].max()


def test_quality_table_records_prediction_method(spark, example, small, target):
    for source, method in ((example, "base_rate"), (small, "regression")):
        modelling.churn_prediction(spark, source, target)
        assert set(
            collect_multiset(
                Warehouse(spark, target)
                .read("churn_prediction_quality")
                .select("method")
            )
        ) == {(method,)}


def test_lifetime_days_prediction_meets_accuracy_thresholds(spark, medium, target):
    predictions = run_and_check_prediction(
        spark, modelling.lifetime_days_prediction, medium, target
    )
    unexplained_variance = (
        (predictions.predicted_days - predictions.actual_days) ** 2
    ).mean() / predictions.actual_days.var(ddof=0)
    assert unexplained_variance <= 0.55
    assert predictions.predicted_days.sum() == pytest.approx(
        predictions.actual_days.sum(), rel=0.15
    )
    metrics = read_quality_metrics(spark, modelling.lifetime_days_prediction, target)
    assert metrics["unexplained_variance"] == pytest.approx(unexplained_variance)


@pytest.mark.parametrize(
    ("tables", "curve_error", "base_error"), [("medium", 6, 0.18), ("large", 3, 0.09)]
)
def test_forecast_errors_are_within_tolerance(
    spark, request, tables, curve_error, base_error
):
    curves = run_and_check_prediction(
        spark, modelling.cohort_curve_forecast, request.getfixturevalue(tables)
    )
    assert (
        np.average(
            (curves.predicted_pct - curves.actual_pct).abs(), weights=curves.cohort_size
        )
        <= curve_error
    )
    active_base = run_and_check_prediction(
        spark, modelling.active_customers_forecast, request.getfixturevalue(tables)
    )
    assert (
        active_base.predicted_customers - active_base.actual_customers
    ).abs().sum() <= base_error * active_base.actual_customers.sum()


@pytest.fixture(scope="module", params=["medium", "awkward", "example", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_projection_matches_markov_chain_of_pooled_transitions(spark, source):
    last_year_filter = "month_start_date BETWEEN '2023-07-01' AND '2024-06-01'"
    previous_state = "lag(state) OVER (PARTITION BY customer_id ORDER BY tenure)"
    transitions = collect_multiset(
        sql(
            source,
            f"SELECT {previous_state}, state FROM {MONTH_STATES_SQL} QUALIFY {last_year_filter}",
        )
    )
    state_counts = Counter(
        sql(source, f"FROM {MONTH_STATES_SQL} WHERE month_start_date = '2024-06-01'")[
            "state"
        ].to_pylist()
    )
    expected = {}
    for month in pd.date_range("2024-07-01", "2027-06-01", freq="MS").date:
        next_counts = Counter(new=transitions[None, "new"] / 12)
        for state, customers in state_counts.items():
            outgoing = Counter(
                {
                    to_state: n
                    for (from_state, to_state), n in transitions.items()
                    if from_state == state
                }
            ) or Counter([state])
            next_counts.update(
                {
                    to_state: customers * n / outgoing.total()
                    for to_state, n in outgoing.items()
                }
            )
        state_counts = next_counts
        expected |= {
            (month, state): state_counts[state]
            for state in ("new", "retained", "reactivated", "churned", "dormant")
        }
    projected = collect_tuples(modelling.active_base_projection(spark, source))
    assert len(projected) == 180
    assert {
        (month, state): customers for month, state, customers in projected
    } == pytest.approx(expected)


def test_cohort_quality_matches_iterative_proportional_fitting(spark, source):
    query = f"""SELECT cohort_month, months_since_acquisition, count(*), count(*) FILTER (is_active)
                    FROM {MONTHLY_ACTIVITY_SQL} WHERE months_since_acquisition > 0 GROUP BY ALL"""
    cells = collect_tuples(sql(source, query))

    def sum_by(axis, value_fn):
        totals = Counter()
        for cell in cells:
            totals[cell[axis]] += value_fn(cell)
        return totals

    def fit_factors(axis, other_factors):
        expected = sum_by(axis, lambda cell: cell[2] * other_factors[cell[1 - axis]])
        active = sum_by(axis, lambda cell: cell[3])
        return {
            level: active[level] / divisor if divisor else 0.0
            for level, divisor in expected.items()
        }

    quality = {cell[0]: 1.0 for cell in cells}
    for _ in range(50):
        quality = fit_factors(0, fit_factors(1, quality))
    eligible = sum_by(0, lambda cell: cell[2])
    active = sum_by(0, lambda cell: cell[3])
    assert sorted(
        map(list, collect_tuples(modelling.cohort_quality_index(spark, source)))
    ) == [
        nearly([cohort, eligible[cohort], active[cohort], quality[cohort]])
        for cohort in sorted(quality)
    ]


def test_churn_odds_ratios_match_newton_raphson_fit(spark, source):
    query = f"""SELECT {COUNTRY}, {CATEGORY}, least(months_since_acquisition, 12)::VARCHAR, is_churn
                    FROM {MONTHLY_ACTIVITY_SQL} WHERE is_churn OR (is_active AND NOT is_acquisition AND NOT is_reactivation)"""
    examples = [
        (set(zip(("country", "category", "tenure"), row)), row[3])
        for row in collect_tuples(sql(source, query))
    ]
    levels = sorted(
        {
            level
            for features, _ in examples
            for level in features
            if level[1] is not None
        }
    )
    fitted = sorted(collect_tuples(modelling.churn_drivers(spark, source)))
    assert [row[:2] for row in fitted] == levels
    if not levels:
        return
    design = np.array(
        [[1, *(level in features for level in levels)] for features, _ in examples],
        float,
    )
    churned = np.array([label for _, label in examples], float)
    ridge = np.diag([0] + [0.001 * len(examples)] * len(levels))
    weights = np.zeros(1 + len(levels))
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - churned) + ridge @ weights
        )
    assert [row[2:4] for row in fitted] == list(
        zip(design.sum(axis=0), churned @ design)
    )[1:]
    np.testing.assert_allclose(
        [row[4] for row in fitted], np.exp(weights[1:]), rtol=1e-5
    )


def test_churn_drivers_raises_when_fit_does_not_converge(spark, example, monkeypatch):
    monkeypatch.setattr("tenura.models.churn_factors.MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        modelling.churn_drivers(spark, example)


def test_churn_drivers_is_empty_without_churn(spark, tmp_path):
    source = write_source(
        tmp_path, activity=[(1, 1, day("2024-01-01"), day("2024-12-31"))]
    )
    assert modelling.churn_drivers(spark, source).isEmpty()


def test_segments_are_compact_and_non_empty(spark, source):
    segments = modelling.customer_segments(spark, source).toArrow()
    query = f"""
        SELECT customer_id, count(*) FILTER (is_active) AS active_months,
               count(*) FILTER (state IN ('new', 'reactivated')) AS active_runs,
               max(tenure) - max(tenure) FILTER (is_active) AS months_since_active
        FROM {MONTH_STATES_SQL} GROUP BY ALL"""
    assert_same_table(segments.drop_columns("segment"), sql(source, query))
    segments_pdf = segments.to_pandas()
    features = segments_pdf[["active_months", "active_runs", "months_since_active"]]
    assert set(segments_pdf.segment) == set(
        range(min(5, len(features.drop_duplicates())))
    )
    if len(segments_pdf) >= 100:
        scaled = (features - features.mean()) / features.std(ddof=0)
        centroids = scaled.groupby(segments_pdf.segment).mean().to_numpy()
        distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
        assert (
            distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
            <= 0.4 * (scaled**2).to_numpy().sum()
        )


def test_repaired_end_dates_match_later_feed_deliveries(spark, medium):
    rows = collect_tuples(checking.snapshot_tail_repair(spark, medium))
    repaired = {
        row[:3]: row[4] for row in rows if row[5] not in ("reported", "unusable")
    }
    query = "SELECT customer_id, subscription_id, from_date, max(to_date) FROM activity_feed GROUP BY ALL"
    delivered = {
        row[:3]: row[3] for row in collect_tuples(sql(medium, query)) if row[3]
    }
    errors = [
        abs((repaired[period] - delivered[period]).days)
        for period in repaired.keys() & delivered.keys()
    ]
    assert len(errors) > 1000
    assert np.mean(np.array(errors) == 0) >= 0.75
    assert np.mean(np.array(errors) <= 2) >= 0.9


def test_each_repair_method_returns_expected_end_date(spark, tmp_path):
    periods = [
        *[
            (1, "2024-07-20", end)
            for end in ("2024-07-30", "2024-08-05", "2024-08-10", "2024-08-10")
        ],
        *[
            (2, "2024-06-10", "2024-07-09"),
            (2, "2024-07-10", "2024-08-09"),
            (2, "2024-08-10", "2024-08-16"),
        ],
        *[
            (3, "2024-06-15", "2024-07-12"),
            (3, "2024-07-13", "2024-08-09"),
            (3, "2024-08-10", "2024-08-16"),
        ],
        *[
            (4, "2024-01-01", "2024-01-03"),
            (4, "2024-08-15", "2024-08-16"),
            (5, "2024-01-01", "2024-08-16"),
        ],
        *[
            (6, "2024-08-12", "2024-08-01"),
            (7, "2024-08-01", "2099-12-31"),
            (None, "2024-08-01", "2024-08-16"),
        ],
        *[(8, "2024-07-19", end) for end in ("2024-08-05", "2024-08-31", "2099-12-31")],
        (9, "2024-07-22", "2024-09-30"),
    ]
    source = write_source(
        tmp_path,
        activity=[
            (customer_id, 1, day(start), day(end))
            for customer_id, start, end in periods
        ],
    )
    repaired_df = checking.snapshot_tail_repair(spark, source).orderBy(
        "customer_id", "from_date"
    )
    assert [(row[0], *row[4:]) for row in collect_tuples(repaired_df)] == [
        (None, date(2024, 8, 16), "unusable"),
        (1, date(2024, 8, 10), "reported"),
        (2, date(2024, 8, 9), "reported"),
        (2, date(2024, 9, 9), "calendar_month"),
        (3, date(2024, 8, 9), "reported"),
        (3, date(2024, 9, 6), "usual_renewal"),
        (4, date(2024, 9, 11), "usual_cycle"),
        (5, date(2024, 8, 16), "unresolved"),
        (6, date(2024, 8, 1), "unusable"),
        (7, date(2099, 12, 31), "unusable"),
        (8, date(2024, 8, 31), "reported"),
        (9, date(2024, 9, 30), "reported"),
    ]

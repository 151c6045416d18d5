"""Project the customer base as a Markov chain over the lifecycle states."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.dates import last_complete_month, month_end
from tenura.functions.rows import create_local_df
from tenura.operators.lifecycle import STATES, count_state_transitions


def active_base_projection(
    activity: DataFrame, as_of: date, horizon: int = 36, base_months: int = 12
) -> DataFrame:
    """Project the expected customers per state for each month after the last complete month.

    Transition and acquisition rates are assumed constant. Spark counts transitions over the last ``base_months``
    months, and the resulting 5x5 matrix is iterated on the driver. States with no outgoing transitions are absorbing.
    """
    last_month = last_complete_month(as_of)
    transition_totals = (
        count_state_transitions(
            activity, month_end(last_month), since=last_month - base_months + 1
        )
        .groupBy("from_state", "to_state")
        .agg(F.sum("customers"), F.expr(f"sum(if(month = {last_month}, customers, 0))"))
    )
    transitions, inflow, state_counts = (
        np.zeros((len(STATES), len(STATES))),
        np.zeros(len(STATES)),
        np.zeros(len(STATES)),
    )
    for (
        from_state,
        to_state,
        customer_count,
        last_month_count,
    ) in transition_totals.collect():
        state_counts[STATES.index(to_state)] += last_month_count
        if from_state is None:
            inflow[STATES.index(to_state)] = customer_count / base_months
        else:
            transitions[STATES.index(from_state), STATES.index(to_state)] = (
                customer_count
            )
    row_totals = transitions.sum(axis=1, keepdims=True)
    transition_probabilities = np.divide(
        transitions, row_totals, out=np.eye(len(STATES)), where=row_totals > 0
    )
    rows = []
    for month in range(last_month + 1, last_month + horizon + 1):
        state_counts = state_counts @ transition_probabilities + inflow
        rows += [
            (month_end(month).replace(day=1), state, customer_count)
            for state, customer_count in zip(STATES, state_counts)
        ]
    return create_local_df(
        activity.sparkSession,
        rows,
        "month_start_date date, state string, expected_customers double",
    )

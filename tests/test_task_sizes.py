"""Builds scale task count rather than task size with the input, and restore the session configuration."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tenura import session
from tenura.plans import JOBS
from tenura.sources.schemas import CUSTOMER_DIMENSION, MONTHLY_FACT, PERIOD_FACT
from tenura.sources.warehouse import Warehouse
from tests.support import assert_matches_specification, session_settings, write_source

TABLES = {
    "subscription_periods": PERIOD_FACT,
    "dim_customer": CUSTOMER_DIMENSION,
    "monthly_activity": MONTHLY_FACT,
}
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("job", ["build_warehouse", *TABLES])
def test_rows_per_task_are_bounded_with_few_shuffle_partitions(
    spark, tmp_path, target, monkeypatch, job
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    source = write_source(
        tmp_path,
        customers=[(i, "Brevia") for i in range(600)],
        activity=[(i, i, date(2024, 7, 1), date(2024, 7, 31)) for i in range(600)],
    )
    small_partition_conf = {
        ADVISORY_PARTITION_SIZE_KEY: "1b",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 2, **small_partition_conf}
    ):
        JOBS[job](spark, source, target)
    for job_name in [job] if job in TABLES else TABLES:
        stored_df = Warehouse(spark, target).read(TABLES[job_name])
        assert (
            max(
                row_count
                for _, row_count in stored_df.groupBy(F.input_file_name())
                .count()
                .collect()
            )
            < 150
        )
        assert_matches_specification(stored_df, job_name, source)


@pytest.mark.parametrize(
    "own, other",
    [
        (ADVISORY_PARTITION_SIZE_KEY, MAX_PARTITION_BYTES_KEY),
        (MAX_PARTITION_BYTES_KEY, ADVISORY_PARTITION_SIZE_KEY),
    ],
)
def test_task_sizing_respects_explicit_settings_and_restores_conf_on_failure(
    spark, own, other
):
    with session_settings(spark, {own: "5m"}):
        original_conf = spark.conf.getAll
        with pytest.raises(RuntimeError, match="for the test"), session.tasks_sized_for(
            spark.range(3)
        ):
            assert spark.conf.get(own) == "5m"
            assert other in spark.conf.getAll.keys() - original_conf.keys()
            raise RuntimeError("stopped for the test")
        assert spark.conf.getAll == original_conf

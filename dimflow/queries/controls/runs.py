"""SLA monitoring based on the scheduler's job run log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.dates import seconds_between
from dimflow.operators import service_levels
from dimflow.operators.joins import adaptive_join
from dimflow.plans.run_forecast import (
    JOB_COL,
    PREDICTION_COL,
    DURATION_COL,
    SIZE_COLS,
    fit_duration_model,
    predict_durations,
    evaluate_predictions,
)
from dimflow.queries.bank import REPORTING_DATE, read_table
from dimflow.session import shared
from dimflow.sources.catalog import Warehouse
from dimflow.sources.tables import overwrite_table

_TIMESTAMP_COLUMNS = ("started_at", "finished_at")


def sla_report(
    spark: SparkSession, data_dir: str, default_minutes: int = 60
) -> DataFrame:
    """Report run durations and SLA breaches per job and source system."""
    runs = _read_distinct_runs(
        spark, data_dir, "job_name", "source_system", "status", *_TIMESTAMP_COLUMNS
    )
    systems = read_table(spark, data_dir, "source_systems").select(
        "source_system", "sla_minutes"
    )
    runs_with_sla = adaptive_join(runs, systems, ["source_system"]).withColumn(
        "limit_minutes", F.coalesce("sla_minutes", F.lit(default_minutes))
    )
    return service_levels.sla_report(
        runs_with_sla,
        ["job_name", "source_system", "limit_minutes"],
        *_TIMESTAMP_COLUMNS,
        limit_seconds=F.col("limit_minutes").cast("bigint") * 60,
        failed=F.col("status") == "FAILED",
    )


def missing_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a source system had no successful ingest."""
    return service_levels.find_missing_days(
        _read_distinct_runs(
            spark, data_dir, "job_name", "source_system", "business_date", "status"
        ),
        read_table(spark, data_dir, "source_systems").select("source_system"),
        "business_date",
        is_attempt=F.col("job_name") == "ingest",
        succeeded=F.col("status") == "SUCCEEDED",
    )


def concurrent_writer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's concurrent writers, which cause commit conflicts."""
    runs = _read_distinct_runs(spark, data_dir, "target_table", *_TIMESTAMP_COLUMNS)
    return service_levels.concurrent_writers(runs, "target_table", *_TIMESTAMP_COLUMNS)


def run_duration_model(
    spark: SparkSession, data_dir: str, training_cutoff: date = REPORTING_DATE
) -> DataFrame:
    """Train on successful runs through ``training_cutoff`` and predict later runs' durations.

    Saves the model and writes its error on the later runs alongside that of a median baseline.
    """
    warehouse = Warehouse.scratch(spark, "run_durations")
    duration = seconds_between(*_TIMESTAMP_COLUMNS).cast("double")
    runs = _read_distinct_runs(
        spark,
        data_dir,
        JOB_COL,
        *SIZE_COLS,
        "business_date",
        "status",
        *_TIMESTAMP_COLUMNS,
    )
    has_valid_duration = (F.col("status") == "SUCCEEDED") & (duration > 0)
    runs = runs.withColumn(DURATION_COL, F.when(has_valid_duration, duration))
    is_holdout = F.col("business_date") > training_cutoff
    training_runs = runs.filter(~is_holdout & F.isnotnull(DURATION_COL)).select(
        JOB_COL, *SIZE_COLS, DURATION_COL
    )
    with shared(training_runs) as training:
        model = fit_duration_model(training)
        model.save(warehouse.folder("model"))
        predictions = predict_durations(model, runs.filter(is_holdout))
        overwrite_table(
            evaluate_predictions(predictions, training), warehouse.table("model_errors")
        )
    return predictions.select("run_id", JOB_COL, PREDICTION_COL)


def _read_distinct_runs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and deduplicate the run log. Rows with the same ``run_id`` are exact duplicates."""
    return (
        read_table(spark, data_dir, "load_runs").select("run_id", *columns).distinct()
    )

"""Predict run duration from features available when the run starts.

Duration is modelled as a fixed overhead plus costs per input row, per input file and per row of
the largest key. Each job gets its own adjustment to these coefficients; unseen jobs use the shared
ones. The whole pipeline, including imputation of missing sizes, is saved as one MLlib model.

Runs have the columns ``job_name``, ``input_rows``, ``input_files`` and ``top_key_rows``. Training
and evaluation also require the duration in ``seconds``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOB_COL = "job_name"
SIZE_COLS = ("input_rows", "input_files", "top_key_rows")
DURATION_COL = "seconds"
PREDICTION_COL = "predicted_seconds"

_MIN_PREDICTED_SECONDS = 0.01


def fit_duration_model(training: DataFrame) -> PipelineModel:
    """Fit the model on completed runs. With no training data, it predicts 60 seconds."""
    stats = training.agg(
        F.min(DURATION_COL).alias("shortest"),
        F.max(DURATION_COL).alias("longest"),
        *[F.avg(F.abs(name).cast("decimal(20, 0)")).alias(name) for name in SIZE_COLS],
    ).first()
    if stats.shortest == stats.longest:
        return PipelineModel(
            [
                _make_column_transformer(
                    {PREDICTION_COL: f"double({stats.shortest or 60})"}
                )
            ]
        )

    # Scale each size by its mean. Sizes are correlated, so a missing one is imputed from another.
    scaled = {name: f"abs({name}) / double({stats[name] or 1})" for name in SIZE_COLS}
    imputed = [
        f"coalesce({', '.join([scaled[name], *scaled.values()])}, 1)"
        for name in SIZE_COLS
    ]
    terms = {f"_x{i}": term for i, term in enumerate(["double(1)", *imputed])}
    # Long runs have higher variance, so weight each run by the inverse square of its size.
    weight = f"pow(1 + {' + '.join(imputed)}, -2)"
    min_prediction = max(stats.shortest, _MIN_PREDICTED_SECONDS)
    stages = [
        _make_column_transformer(
            {**terms, "_weight": weight, "_job": f"concat('job ', {JOB_COL})"}
        ),
        StringIndexer(inputCol="_job", outputCol="_job_no", handleInvalid="keep"),
        OneHotEncoder(inputCol="_job_no", outputCol="_is_job"),
        VectorAssembler(inputCols=list(terms), outputCol="_terms"),
        Interaction(inputCols=["_is_job", "_terms"], outputCol="_adjustments"),
        VectorAssembler(
            inputCols=[*list(terms)[1:], "_adjustments"], outputCol="_features"
        ),
        LinearRegression(
            featuresCol="_features",
            labelCol=DURATION_COL,
            weightCol="_weight",
            predictionCol="_estimate",
            regParam=0.1,
        ),
        _make_column_transformer(
            {
                PREDICTION_COL: f"bround(greatest(_estimate, double({min_prediction})), 2)"
            }
        ),
    ]
    return Pipeline(stages=stages).fit(training)


def predict_durations(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, which is always finite and positive."""
    return model.transform(runs).select(*runs.columns, PREDICTION_COL)


def evaluate_predictions(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and a training-median baseline."""
    # Round to whole seconds, since the exact median keeps one counter per distinct duration.
    median = training.agg(F.median(F.rint(DURATION_COL))).scalar()
    return predictions.withColumn("_baseline", median).agg(
        F.count(DURATION_COL).alias("n_timed_runs"),
        F.avg(F.abs(F.col(PREDICTION_COL) - F.col(DURATION_COL))).alias(
            "model_error_seconds"
        ),
        F.avg(F.abs(F.col("_baseline") - F.col(DURATION_COL))).alias(
            "baseline_error_seconds"
        ),
    )


def _make_column_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")

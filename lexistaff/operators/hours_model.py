"""Estimate the hours of a task from what is known when its request comes in.

A survival regression (accelerated failure time) also learns from tasks that were
not finished by the cutoff: they are censored, known only to take longer than what
had passed. Estimates are medians, which err least on average.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.functions.time import hours_between
from lexistaff.operators.cleaning import MIN_HOURS

# The task's own type and languages share this many hashed columns, so new ones need no new model.
_HASHED = 64
_TEXTS = ("TASK_TYPE", "SOURCE_LANG", "TARGET_LANG")
_YEAR = 8766.0


def _inputs(tasks: DataFrame) -> DataFrame:
    length = F.coalesce(F.least(F.greatest(hours_between("START", "END"), F.lit(MIN_HOURS)), F.lit(_YEAR)), F.lit(1.0))
    texts = [F.coalesce(c, F.lit("")).alias(f"_{c}") for c in _TEXTS]
    return tasks.select("*", F.log(length).alias("_length"), *texts)


def fit_hours(task_log: DataFrame, cutoff: dt.date) -> PipelineModel:
    """Fit on the tasks started before ``cutoff``, as the log stood then.

    Of a task delivered later nothing is used but that it was unfinished: at the usual
    pace of finished tasks it had taken the hours since its start, at least."""
    until = F.lit(cutoff).cast("timestamp_ntz")
    started = task_log.where((F.col("START") < until) & F.col("DELIVERED").isNotNull())
    hours = F.when((F.col("HOURS") > 0) & ~F.isnan("HOURS"), F.col("HOURS"))
    finished = started.where((F.col("DELIVERED") < until) & (F.col("DELIVERED") > F.col("START"))).withColumn("_hours", hours).where("_hours IS NOT NULL")
    pace = finished.agg((F.sum("_hours") / F.sum(hours_between("START", "DELIVERED"))).alias("_pace"))  # one row
    waited = F.greatest(hours_between("START", until) * F.coalesce("_pace", F.lit(1.0)), F.lit(MIN_HOURS))
    unfinished = started.where(F.col("DELIVERED") >= until).crossJoin(F.broadcast(pace)).withColumn("_hours", waited).drop("_pace")
    examples = finished.withColumn("_ended", F.lit(1.0)).unionByName(unfinished.withColumn("_ended", F.lit(0.0)))
    hasher = FeatureHasher(inputCols=["_length", *(f"_{c}" for c in _TEXTS)], outputCol="_features", numFeatures=_HASHED)
    regression = AFTSurvivalRegression(featuresCol="_features", labelCol="_hours", censorCol="_ended", predictionCol="_scale",
                                       quantileProbabilities=[0.5], quantilesCol="_median")
    return Pipeline(stages=[hasher, regression]).fit(_inputs(examples).select("_hours", "_ended", "_length", *(f"_{c}" for c in _TEXTS)))


def with_estimated_hours(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """``requests`` with ``estimated_hours``, above 0 and at most a year."""
    median = F.element_at(vector_to_array("_median"), 1)
    told = model.transform(_inputs(requests))
    return told.select(*requests.columns, F.least(F.greatest(median, F.lit(MIN_HOURS)), F.lit(_YEAR)).alias("estimated_hours"))

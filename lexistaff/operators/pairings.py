"""How well a translator will do for a client, also where the two never worked together.

A translator's fair mean quality (``fair_scores``) is the base. What is left of each known
pairing's quality is factored by alternating least squares, so that clients with like
grades lend each other their translators' results.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff import workspace
from lexistaff.operators.fair_scores import fair_means
from lexistaff.operators.scan import number_rows

_SIDES = {"TRANSLATOR": "translators", "MANUFACTURER": "clients"}


def fit_pairings(tasks: DataFrame, path: str, *, rank: int = 4, reg_param: float = 1.0, seed: int = 7) -> None:
    """Learn from ``tasks`` (TRANSLATOR, MANUFACTURER, QUALITY_EVALUATION) and store the model at
    ``path``, which must be new. Tasks without a quality only make their pairing known."""
    fair, overall = fair_means(tasks, "TRANSLATOR", "QUALITY_EVALUATION")
    base = workspace.store(fair, f"{path}/translator_means")
    workspace.store(overall, f"{path}/overall_mean")
    pairs = workspace.store(tasks.groupBy(*_SIDES).agg(F.avg(_graded()).alias("quality")), f"{path}/known_pairings")
    ids = {}
    for column, name in _SIDES.items():
        numbered = number_rows(pairs.select(column).distinct(), [F.col(column).asc()], name=f"{column}_id")
        ids[column] = workspace.store(numbered.withColumn(f"{column}_id", F.col(f"{column}_id").cast("int")), f"{path}/{name}")
    left = pairs.where("quality IS NOT NULL").join(base, "TRANSLATOR").withColumn("_left", F.col("quality") - F.col("fair"))
    for column in _SIDES:
        left = left.join(ids[column], column)
    known = workspace.cut_lineage(left.select(*(f"{c}_id" for c in _SIDES), "_left"))
    if not known.isEmpty():
        als = ALS(userCol="TRANSLATOR_id", itemCol="MANUFACTURER_id", ratingCol="_left", rank=rank, regParam=reg_param, seed=seed).setPredictionCol("_more")
        als.fit(known).write().save(f"{path}/factors")
    workspace.store(known.agg(F.count(F.lit(1)).alias("pairings")), f"{path}/size")


def _graded():
    return F.when(~F.isnan("QUALITY_EVALUATION"), F.col("QUALITY_EVALUATION"))


def predict_pairings(tasks: DataFrame, path: str) -> DataFrame:
    """``index``, both names, ``new_pairing`` and ``predicted_quality`` of each task by the model at ``path``.

    Names that the model does not know count as average; without any graded task it predicts 0."""
    spark = tasks.sparkSession
    stored = {name: spark.read.parquet(f"{path}/{name}") for name in ("translator_means", "overall_mean", "known_pairings", "size", *_SIDES.values())}
    wanted = tasks.select(*_SIDES).distinct()
    for column, name in _SIDES.items():
        wanted = wanted.join(stored[name], column, "left")
    if stored["size"].first()["pairings"]:
        known = ALSModel.load(f"{path}/factors").transform(wanted.where("TRANSLATOR_id IS NOT NULL AND MANUFACTURER_id IS NOT NULL"))
        wanted = wanted.join(known.select(*_SIDES, "_more"), [*_SIDES], "left")
    else:
        wanted = wanted.withColumn("_more", F.lit(None).cast("float"))
    more = F.coalesce(F.when(~F.isnan("_more"), F.col("_more")).cast("double"), F.lit(0.0))
    seen = stored["known_pairings"].select(*_SIDES, F.lit(False).alias("_new"))
    predicted = (wanted.join(stored["translator_means"], "TRANSLATOR", "left").crossJoin(F.broadcast(stored["overall_mean"])).join(seen, [*_SIDES], "left")
                 .select(*_SIDES, F.coalesce("_new", F.lit(True)).alias("new_pairing"),
                         (F.coalesce("fair", "overall", F.lit(0.0)) + more).alias("predicted_quality")))
    return tasks.select("index", *_SIDES).join(predicted, [*_SIDES]).select("index", *_SIDES, "new_pairing", "predicted_quality")

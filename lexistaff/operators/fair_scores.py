"""Scores that let a short record count for little: each translator's mean is drawn
towards the mean of all, the more so the fewer tasks it rests on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistaff.operators.curation import CURATED_TASKS_SQL_CTE


def fair_means(rows: DataFrame, key: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Per ``key`` its ``fair`` mean of ``value``, and the ``overall`` mean in one row.

    The share of its own mean that a key keeps is between / (between + within / n), with
    the variance between keys and within them estimated from the rows (one-way random
    effects). Where there is no variance between keys, or it cannot be estimated, every
    key gets the overall mean. Nulls and NaNs are left out; without any value the overall
    mean is null. Rows are reduced to one per key before anything else."""
    x = F.col(value).cast("double")
    per = rows.where(x.isNotNull() & ~F.isnan(x)).groupBy(key).agg(
        F.count(F.lit(1)).alias("_count"), F.avg(x).alias("_mean"), (F.var_pop(x) * F.count(F.lit(1))).alias("_inside"))
    n, m = F.col("_count"), F.col("_mean")
    overall = per.agg(F.sum("_count").alias("_rows"), F.try_divide(F.sum(n * m), F.sum(n)).alias("overall"))
    centred = per.crossJoin(F.broadcast(overall))  # one row
    sums = centred.agg(F.max("overall").alias("overall"), F.max("_rows").alias("_rows"), F.count(F.lit(1)).alias("_keys"), F.sum("_inside").alias("_inside_all"),
                       F.sum(n * n).alias("_nn"), F.sum(n * (m - F.col("overall")) * (m - F.col("overall"))).alias("_apart"))
    within = F.try_divide(F.col("_inside_all"), F.col("_rows") - F.col("_keys"))
    spread = sums.select("overall", within.alias("_within"), "_apart", "_keys", (F.col("_rows") - F.try_divide(F.col("_nn"), F.col("_rows"))).alias("_size"))
    between = F.try_divide(F.col("_apart") - (F.col("_keys") - 1) * F.col("_within"), F.col("_size"))
    estimated = spread.select("overall", "_within", between.alias("_between"))
    own = F.col("_between") / (F.col("_between") + F.col("_within") / n)
    fair = F.when(F.col("_between") > 0, F.col("overall") + (m - F.col("overall")) * own).otherwise(F.col("overall"))
    return per.crossJoin(F.broadcast(estimated)).select(key, fair.alias("fair")), overall.select("overall")


def fair_translator_scores(history: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each scheduled translator's fair quality and punctuality and their product; newcomers get the means of all."""
    worked = history.where(F.col("TRANSLATOR").isNotNull())
    out = schedules.where(F.col("NAME").isNotNull()).select("NAME").distinct()
    counts = worked.groupBy(F.col("TRANSLATOR").alias("NAME")).agg(F.count(F.lit(1)).alias("tasks"))
    out = out.join(counts, "NAME", "left").withColumn("tasks", F.coalesce("tasks", F.lit(0)))
    for value, name in (("QUALITY_EVALUATION", "fair_quality"), ("ON_TIME", "fair_on_time")):
        fair, overall = fair_means(worked, "TRANSLATOR", value)
        out = (out.join(fair.withColumnRenamed("TRANSLATOR", "NAME"), "NAME", "left").crossJoin(F.broadcast(overall))
               .withColumn(name, F.coalesce("fair", "overall")).drop("fair", "overall"))
    return out.withColumn("score", F.col("fair_quality") * F.col("fair_on_time"))


def _fair_sql(value: str, name: str) -> str:
    return f"""
{name}_rows AS (SELECT TRANSLATOR, CAST({value} AS DOUBLE) AS x FROM curated
                WHERE TRANSLATOR IS NOT NULL AND {value} IS NOT NULL AND NOT isnan(CAST({value} AS DOUBLE))),
{name}_per AS (SELECT TRANSLATOR, count(*) AS n, avg(x) AS m FROM {name}_rows GROUP BY 1),
{name}_all AS (SELECT count(*) AS nn, avg(x) AS mm, (SELECT count(*) FROM {name}_per) AS t FROM {name}_rows),
{name}_within AS (SELECT CASE WHEN nn > t THEN (SELECT sum((x - m) * (x - m)) FROM {name}_rows JOIN {name}_per USING (TRANSLATOR)) / (nn - t) END AS w
                  FROM {name}_all),
{name}_between AS (SELECT (SELECT sum(n * (m - mm) * (m - mm)) - (t - 1) * w FROM {name}_per) /
                          nullif((SELECT nn - sum(n * n) / nn FROM {name}_per), 0) AS b FROM {name}_all, {name}_within),
{name} AS (SELECT TRANSLATOR, CASE WHEN b > 0 THEN mm + (m - mm) * b / (b + w / n) ELSE mm END AS {name}
           FROM {name}_per, {name}_all, {name}_within, {name}_between)"""


FAIR_SCORES_SQL = f"""
WITH {CURATED_TASKS_SQL_CTE}, {_fair_sql("QUALITY_EVALUATION", "fair_quality")}, {_fair_sql("ON_TIME", "fair_on_time")},
named AS (SELECT DISTINCT NAME FROM translator_schedules WHERE NAME IS NOT NULL),
scored AS (
  SELECT NAME, (SELECT count(*) FROM curated c WHERE c.TRANSLATOR = NAME) AS tasks,
         coalesce(q.fair_quality, (SELECT mm FROM fair_quality_all)) AS fair_quality,
         coalesce(o.fair_on_time, (SELECT mm FROM fair_on_time_all)) AS fair_on_time
  FROM named LEFT JOIN fair_quality q ON q.TRANSLATOR = NAME LEFT JOIN fair_on_time o ON o.TRANSLATOR = NAME)
SELECT *, fair_quality * fair_on_time AS score FROM scored
"""

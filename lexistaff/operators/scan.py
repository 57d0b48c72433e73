"""Order-dependent numbering and running totals without a single-task window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` (or with a hot key)
funnels rows into one task. Here rows are range-partitioned on the full
ordering instead, so even one key holding a third of the data spreads over
many tasks; each task works locally and small per-partition totals stitch
the pieces together. The ranged rows are checkpointed to the shared folder
first: the sampled range bounds and the row order inside each partition are
then fixed, so a recomputation after a lost executor numbers the same rows
the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexistaff import workspace


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    ranged = df.repartitionByRange(_partitions(df, num_partitions), *order).sortWithinPartitions(*order)
    return workspace.cut_lineage(ranged)


def number_rows(df: DataFrame, order: list[Column], *, name: str = "row_position",
                start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add a gapless position ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (end it with a unique key) for the numbers
    to be reproducible. Only one count per partition reaches the driver.
    """
    ranged = _ranged(df, order, num_partitions)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = dict(tagged.groupBy("_pid").count().collect())
    offsets, running = [], start
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return tagged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("bigint"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's place within the partition in the lower 33.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    first = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    return tagged.withColumn(name, first + local).drop("_pid", "_mid")


def running_sums(df: DataFrame, by: list[str], order: list[Column], values: list[str], *,
                 prefix: str = "cum_", num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same ``by`` key that
    come at or before the row in ``order`` (``order`` unique within a key).

    Local running sums are taken per (range partition, key); each piece then
    adds the totals of the same key in earlier partitions. Those totals have at
    most one row per partition and key, so every step stays balanced.
    """
    keyed_order = [F.col(c).asc_nulls_first() for c in by] + list(order)
    tagged = _ranged(df, keyed_order, num_partitions).withColumn("_pid", F.spark_partition_id())
    local_w = (
        Window.partitionBy("_pid", *by).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.select("*", *[F.sum(v).over(local_w).alias(f"_loc_{v}") for v in values])
    totals = tagged.groupBy("_pid", *by).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    carry_w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        "_pid", *by,
        *[F.coalesce(F.sum(f"_tot_{v}").over(carry_w), F.lit(0)).alias(f"_carry_{v}") for v in values],
    )
    cond = [local["_pid"] == carry["_pid"]] + [local[c].eqNullSafe(carry[c]) for c in by]
    joined = local.join(carry, cond, "left")
    out = joined.select(
        *[local[c] for c in df.columns],
        *[(F.coalesce(carry[f"_carry_{v}"], F.lit(0)) + local[f"_loc_{v}"]).alias(f"{prefix}{v}")
          for v in values],
    )
    return out


def running_sums_by_piece(df: DataFrame, by: list[str], piece: str, order: list[Column], values: list[str], *,
                          prefix: str = "cum_") -> DataFrame:
    """``running_sums`` for rows whose column ``piece`` cuts each key's order into stretches, as months cut time.

    ``piece`` must rise with ``order`` and, like the key, hold no null. Every stretch is summed on its own and adds the
    totals of those before it, so the rows are shuffled once and neither sampled nor stored."""
    keys = [*by, piece]
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.select("*", *[F.sum(v).over(so_far).alias(f"_loc_{v}") for v in values])
    earlier = Window.partitionBy(*by).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    carry = df.groupBy(*keys).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values]).select(
        *keys, *[F.coalesce(F.sum(f"_tot_{v}").over(earlier), F.lit(0)).alias(f"_carry_{v}") for v in values])
    return local.join(carry, keys).select(*df.columns, *[(F.col(f"_carry_{v}") + F.col(f"_loc_{v}")).alias(f"{prefix}{v}") for v in values])


def last_known(rows: DataFrame, changes: DataFrame, by: list[str], *, at: str, since: str, value: str, name: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the ``value`` of the latest row of ``changes`` with the same ``by`` key
    whose ``since`` is not after the row's ``at``; a null ``since`` counts as always before.

    Rows and changes are range-partitioned together by key and time. Each piece carries
    its last value forward, and a key that runs on over a partition's end hands it to
    the next piece, so a key with a third of all rows spreads over many tasks. At most
    one such value per partition crosses over, which bounds the broadcast. Rows with a
    null in the key or in ``at`` get null. ``changes`` has one row per key and time."""
    known = rows.where(" AND ".join(f"`{c}` IS NOT NULL" for c in (*by, at)))
    asked = known.select(*by, F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"))
    told = changes.select(*by, F.col(since).alias("_at"), F.lit(0).alias("_kind"), F.struct(F.col(value).alias("v")).alias("_told"))
    order = [F.col("_at").asc_nulls_first(), F.col("_kind").asc()]
    events = asked.unionByName(told, allowMissingColumns=True)
    placed = _ranged(events, [*[F.col(c).asc_nulls_first() for c in by], *order], num_partitions).withColumn("_pid", F.spark_partition_id())
    so_far = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.select("_pid", *by, "_row", F.last("_told", ignorenulls=True).over(so_far).alias("_told"))
    ends = placed.groupBy("_pid", *by).agg(F.max_by("_told", F.when(F.col("_kind") == 0, F.struct("_at"))).alias("_end"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_pid", *by, F.last("_end", ignorenulls=True).over(earlier).alias("_carried")).where("_carried IS NOT NULL")
    joined = local.where("_row IS NOT NULL").join(F.broadcast(carried), ["_pid", *by], "left")
    found = joined.select("_row.*", F.coalesce("_told", "_carried")["v"].alias(name))
    unknown = rows.where(" OR ".join(f"`{c}` IS NULL" for c in (*by, at)))
    return found.unionByName(unknown, allowMissingColumns=True)

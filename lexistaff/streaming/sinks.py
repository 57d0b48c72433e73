"""Sources and idempotent sinks for micro-batch jobs.

``BatchLog`` is an append-only Parquet folder partitioned by micro-batch id.
Writing a batch overwrites only its own partition, so a batch replayed after
a failure replaces its earlier attempt instead of adding to it: with the
query's checkpoint this gives exactly-once results from ``foreachBatch``.
Readers take, per key, the row of the latest batch (or greatest order
column), with a map-side-combined ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"


# Input of one micro-batch: a backlog is worked off in steps of this size, each with its own commit.
BATCH_BYTES = 64 * 2**30


def stream_table(spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet table, stored as one file or as a folder of files, read as a stream
    in micro-batches of about ``batch_bytes`` (at least one file each)."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # Streams take a single file only where the path is a pattern; this one matches the path itself.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


class BatchLog:
    """Rows of each micro-batch, stored under ``path/_batch=<id>``.

    With a declared ``schema`` a log without any row yet reads as empty."""

    def __init__(self, path: str, schema: str | None = None):
        self.path = path
        self.schema = schema
        self._written: set[int] = set()

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(self.path))
        self._written.add(batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read
        if self.schema:
            reader = reader.schema(f"{self.schema}, {BATCH_COLUMN} BIGINT")
        return reader.parquet(self.path)

    def latest(self, spark: SparkSession, keys: list[str], order: Column | None = None) -> DataFrame:
        """Per key, the row with the greatest ``order`` (default: latest batch)."""
        return self._latest(self.read(spark), keys, order)

    def merge(self, spark: SparkSession, keys: list[str], order: Column | None = None) -> None:
        """Put what this object has written into its last batch, one row per key, and remove its other batches.

        Call it between runs, when all these batches are committed. The merged rows are
        added before anything is removed, and say the same as those beside them, so ``latest``
        is right at every moment. Batches of earlier runs stay as they are."""
        *older, last = sorted(self._written) or [None]
        if older:
            rows = self.read(spark).where(F.col(BATCH_COLUMN).isin(*older, last))
            merged = self._latest(rows, keys, order).withColumn(BATCH_COLUMN, F.lit(last).cast("bigint"))
            merged.write.mode("append").partitionBy(BATCH_COLUMN).parquet(self.path)
            for batch_id in older:
                folder = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{BATCH_COLUMN}={batch_id}")
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._written.clear()

    @staticmethod
    def _latest(rows: DataFrame, keys: list[str], order: Column | None) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
        order = order if order is not None else F.col(BATCH_COLUMN)
        picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_row"))
        return picked.select(*keys, "_row.*")


def run_available(df: DataFrame, checkpoint: str, *, output_mode: str = "update", sink=None,
                  path: str | None = None) -> None:
    """Process everything available now, then stop; a rerun with the same
    checkpoint resumes after the last committed batch."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True)
    if sink is not None:
        query = writer.foreachBatch(sink).start()
    else:
        query = writer.format("parquet").option("path", path).start()
    query.awaitTermination()

"""Account of every landed file, kept while its lines are ingested.

Each micro-batch reduces its lines to distinct ones per file, with their
number and whether they are valid, and stores them under its batch id.  A
micro-batch that runs again replaces what it wrote.  Its readings and rejects
must add up to the lines that came in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moteflow.session import path_exists
from moteflow.streaming.ingest import DEFAULT_TRIGGER, parse_landed, with_trigger

LEDGER_SCHEMA = "file_name string, n_lines bigint, n_readings bigint, n_rejects bigint, n_repeats bigint"


def _totals() -> list[Column]:
    return [F.coalesce(F.sum(F.when(of_kind, F.col("n"))), F.lit(0)).alias(name)
            for name, of_kind in (("n_readings", F.col("valid")), ("n_rejects", ~F.col("valid")))]


class FileLedger:
    """``foreachBatch`` function that accounts for the lines (``file_name``, ``line``) of each micro-batch."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{self.path}/lines/batch_id={batch_id}"
        parsed = parse_landed(batch, keys=("file_name",)).select("file_name", "line", F.col("p.reason").isNull().alias("valid"))
        parsed.groupBy("file_name", "line", "valid").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        totals = (spark.read.parquet(path).agg(*_totals()).withColumn("lines", F.lit(batch.count())))
        # Counted from what was written, not by accumulators, which count the tasks of lost executors twice.
        metrics = totals.first()
        if metrics["n_readings"] + metrics["n_rejects"] != metrics["lines"]:
            raise RuntimeError(f"micro-batch {batch_id} lost or repeated lines: {metrics.asDict()}")
        totals.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batches/batch_id={batch_id}")

    def batches(self, spark: SparkSession) -> DataFrame:
        """Lines, readings and rejects of each micro-batch."""
        return spark.read.parquet(f"{self.path}/batches").select("batch_id", "lines", "n_readings", "n_rejects")

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per file: its lines, readings, rejects and lines beyond the first of each distinct one."""
        if not path_exists(spark, f"{self.path}/lines"):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        # A line can come back in a later micro-batch, so lines are added up before files.
        lines = spark.read.parquet(f"{self.path}/lines").groupBy("file_name", "line", "valid").agg(F.sum("n").alias("n"))
        n = F.sum("n")
        return lines.groupBy("file_name").agg(n.alias("n_lines"), *_totals(), (n - F.count(F.lit(1))).alias("n_repeats"))


def start_ledger(lines: DataFrame, ledger: FileLedger, checkpoint: str, trigger=DEFAULT_TRIGGER) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(ledger).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()

"""Text-file sources: raw feed files, location files and the landing folder.

These read the files the sensor feed is made of, returning the same columns
as the stored tables, so every operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moteflow.session import checkpoint_root


def raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed text as ``(line_no, line)``, unstripped; only a line feed ends a line.

    Lines are numbered from 1 through all files in name order.  Large files
    are read in splits by many tasks: each split numbers its own lines, and a
    running sum over the splits' sizes, one small row each, places them.  The
    lines are checkpointed in between, so that both passes see the same splits.
    """
    checkpoint_root(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")).checkpoint()
    earlier = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first")).select(
        "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(splits, "_split").select((F.col("_at") + F.col("_shift")).alias("line_no"), "line")


def location_files(spark: SparkSession, folder: str) -> DataFrame:
    """Location files, one per space, as ``(file_name, line)`` rows.

    ``file_name`` keeps the ``locations/space_<id>.txt`` tail that names the
    space, whatever the folder is.
    """
    tail = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)
    return (spark.read.option("lineSep", "\n").text(folder)
            .select(tail.alias("file_name"), F.col("value").alias("line")))


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files dropped into the landing folder or its subfolders, as a stream of lines.

    Each landed file is picked up once.  ``file_name`` is its name with the
    folder it lies in, such as its gateway's; ``landed_at`` is its
    modification time.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"))

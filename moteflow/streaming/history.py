"""Tables that micro-batches keep current by replacing single blocks of time.

Each micro-batch writes new versions of the blocks that it touches, and then a
manifest that names the newest version of every block.  Readers open only the
blocks they ask for, one version of each, however many micro-batches came
before.  A block or manifest is never changed once written: a micro-batch that
runs again starts from the manifest before its own and writes the same versions
anew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from moteflow.session import child_names, delete_made, path_exists

# Replaced versions stay for so many micro-batches, for readers that have just opened them.
KEPT_BATCHES = 10


class BlockTable:
    """A table with a ``block`` column, stored as versions of blocks under ``path``."""

    def __init__(self, path: str):
        self.path = path
        # Folders that this run wrote and later replaced, with the micro-batch that replaced them.
        self._made: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def _folder(self, batch_id: int, block: int) -> str:
        return f"{self.path}/data/{batch_id}/block={block}"

    def versions(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """The micro-batch that wrote each block's newest version, as known before micro-batch ``before``."""
        found = [int(name) for name in child_names(spark, f"{self.path}/manifests") if before is None or int(name) < before]
        if not found:
            return {}
        # One short row for each block of time with data.
        return {row["block"]: row["batch_id"] for row in spark.read.parquet(f"{self.path}/manifests/{max(found)}").collect()}

    def read(self, spark: SparkSession, blocks: Iterable[int] | None = None, before: int | None = None) -> DataFrame | None:
        """The newest rows of ``blocks`` (by default of all), or None if they hold none."""
        versions = self.versions(spark, before)
        paths = [self._folder(versions[b], b) for b in (sorted(versions) if blocks is None else blocks) if b in versions]
        return spark.read.parquet(*paths) if paths else None

    def replace(self, rows: DataFrame, blocks: list[int], batch_id: int, order: str) -> None:
        """Make ``rows`` the whole content of ``blocks``; each block is written by one task, sorted by ``order``."""
        spark = rows.sparkSession
        versions = self.versions(spark, batch_id)
        (rows.repartition("block").sortWithinPartitions("block", order)
         .write.mode("overwrite").partitionBy("block").parquet(f"{self.path}/data/{batch_id}"))
        for block in blocks:
            old = self._folder(versions[block], block) if block in versions else None
            if old in self._made:
                self._replaced.append((batch_id, old))
            versions.pop(block, None)
            if path_exists(spark, self._folder(batch_id, block)):
                versions[block] = batch_id
                self._made.add(self._folder(batch_id, block))
        (spark.createDataFrame(list(versions.items()), "block long, batch_id long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/manifests/{batch_id}"))
        while self._replaced and self._replaced[0][0] <= batch_id - KEPT_BATCHES:
            folder = self._replaced.pop(0)[1]
            self._made.discard(folder)
            delete_made(spark, folder)

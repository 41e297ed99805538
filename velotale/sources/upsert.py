"""Upserts into a Parquet table without a table format: append batches, pick the newest row when reading.

Every merge writes its rows into a folder of its own and touches nothing else,
so its cost follows the batch, not the table.  A reader takes the newest row
per key over all batches.  Nothing that was written before is ever replaced:
a merge that is interrupted leaves the table as it was, and a batch that is
merged again, say by a stream after a restart, only replaces its own folder.

Old batches can be folded together with :meth:`MergedTable.compact`, which
writes a new table beside the old one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from velotale.operators.common import newest_per_key

BATCH = "_merged_batch"


class MergedTable:
    """A Parquet table at ``path`` with one current row per ``keys``: the greatest by ``order``."""

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = tuple(keys)
        self.order = tuple(order)

    def merge(self, batch: DataFrame, batch_id: int | str | None = None) -> None:
        """Add a batch of rows; nothing is deleted.

        A batch with the ``batch_id`` of an earlier one replaces it, which
        makes replays harmless.  Without an id the batch gets a new one;
        merging the same rows twice still gives the same table.
        """
        name = uuid.uuid4().hex if batch_id is None else batch_id
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={name}")

    def exists(self, spark: SparkSession) -> bool:
        """Whether any batch has been merged."""
        try:
            return bool(spark.read.parquet(self.path).columns)
        except AnalysisException:
            return False

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return newest_per_key(spark.read.parquet(self.path).drop(BATCH), self.keys, self.order)

    def read_batch(self, spark: SparkSession, batch_id: int | str) -> DataFrame:
        """The rows of one merged batch as they were written."""
        return spark.read.parquet(f"{self.path}/{BATCH}={batch_id}")

    def compact(self, spark: SparkSession, path: str) -> "MergedTable":
        """Write the current rows as one batch of a new table at ``path`` and return it; this table stays."""
        table = MergedTable(path, self.keys, self.order)
        table.merge(self.read(spark), "compacted")
        return table

"""Streaming upserts: landing folders in, current tables out.

Every sink is a ``foreachBatch`` function that appends what its table needs
from the micro-batch, in one write per table.  What a table holds is a pure
function of the rows seen so far, independent of the order and batching in
which they arrive, so late rows, copies and a batch replayed after a restart
all give the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.operators import completions as C
from velotale.operators import payloads as P
from velotale.operators.activities import bad_row, is_ride
from velotale.operators.common import utc_date
from velotale.operators.tracks import track_points
from velotale.sources.tables import SCHEMAS
from velotale.sources.upsert import MergedTable

BatchFn = Callable[[DataFrame, int], None]


def landing_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files landed at ``path`` (a folder or a glob).

    The declared schema of ``table`` is used; no inference is done, so a
    new file never changes the stream's columns.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, sink: BatchFn, checkpoint: str, name: str | None = None) -> None:
    """Process everything landed so far, in micro-batches, then stop.

    Progress is saved under ``checkpoint`` (a shared folder), so a later call
    with the same checkpoint resumes after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


ACTIVITY_COLUMNS = (
    "activity_id",
    "athlete_id",
    "name",
    "type",
    "start_date",
    "start_date_local",
    "distance",
    "moving_time",
    "elapsed_time",
    "fetched_at",
)


class CurrentActivitiesSink:
    """Keeps the newest good landed row per activity; bad rows go to a quarantine table.

    A row is bad when it starts after it landed or has a negative time or
    distance; such a row never becomes current.
    """

    def __init__(self, folder: str):
        self.current = MergedTable(f"{folder}/current", ("activity_id",), ("fetched_at",))
        self.quarantine = MergedTable(f"{folder}/quarantine", ("activity_id", "fetched_at"), ("fetched_at",))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ACTIVITY_COLUMNS)
        self.current.merge(rows.where(~bad_row()), batch_id)
        self.quarantine.merge(rows.where(bad_row()), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.current.read(spark)


class TrackPointsSink:
    """Keeps the newest track of each activity; its points are taken from it when reading.

    A newer stream thereby replaces all points of an older one, also when it
    has fewer points or none.
    """

    def __init__(self, folder: str):
        self.tracks = MergedTable(f"{folder}/tracks", ("activity_id",), ("fetched_at",))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.tracks.merge(batch.select("activity_id", "athlete_id", "fetched_at", "latlng"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return track_points(self.tracks.read(spark))


class DetailsSink:
    """Keeps the newest parsed successful payload per activity; rejects go to a quarantine table."""

    def __init__(self, folder: str):
        self.details = MergedTable(f"{folder}/details", ("activity_id",), ("fetched_at",))
        self.quarantine = MergedTable(f"{folder}/quarantine", ("activity_id", "fetched_at"), ("fetched_at",))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        own = P.activity_fields(batch).where(F.col("body_id") == F.col("activity_id")).drop("body_id")
        self.details.merge(own, batch_id)
        self.quarantine.merge(P.payload_rejects(batch), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.details.read(spark)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self.quarantine.read(spark)


class ReplyCacheSink:
    """Keeps the newest usable reply per model request (ties to the larger call id)."""

    def __init__(self, folder: str):
        self.cache = MergedTable(f"{folder}/cache", ("request_key",), ("requested_at", "call_id"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.cache.merge(C.completion_cache(batch), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.cache.read(spark)


class DailyRideCountsSink:
    """Rides and riders per UTC start day, following edits and late rows.

    The sink keeps the current row of every activity and counts when read, so
    a ride edited into another type leaves its day and a row landed months
    late joins its day.
    """

    def __init__(self, folder: str):
        self.current = MergedTable(f"{folder}/current", ("activity_id",), ("fetched_at",))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.current.merge(batch.select("activity_id", "athlete_id", "type", "start_date", "fetched_at"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        rides = self.current.read(spark).where(is_ride("type"))
        return rides.groupBy(utc_date(F.col("start_date")).alias("day")).agg(
            F.count("*").alias("rides"), F.count_distinct("athlete_id").alias("riders")
        )

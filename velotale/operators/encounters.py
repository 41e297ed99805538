"""Rides of different athletes that meet in time and place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotale.functions.geo import haversine_m
from velotale.operators.places import cell_of, cell_size_deg, reach_cells

# Widths of time buckets in microseconds: four hours, and 64 times as much per level up to all of time.
BUCKET_US: tuple[int, ...] = tuple(4 * 3_600_000_000 * 64**level for level in range(5))


def rides_together(rides: DataFrame, radius_m: int = 200) -> DataFrame:
    """Pairs of rides by different athletes that overlap in time and start within ``radius_m``.

    ``rides`` has activity_id, athlete_id, start_date, elapsed_time and the
    start point ``lat``, ``lng``; rides with a null in the point take no part.
    Two rides overlap when each starts before the other ends, or when both
    start at the same instant; negative times count as zero.

    The later start of an overlapping pair lies within the earlier ride.  So
    every ride is entered under the time buckets that it covers and the grid
    cells within reach of its start, and is looked up once, under its own
    start.  Buckets are as wide as the ride is long, so it covers two at most,
    and a pair meets exactly once.  Both sides of the join come straight from
    the rides, so Spark can split the bucket of a busy hour.

    Columns: activity_a (the smaller id), activity_b, athlete_a, athlete_b,
    overlap_seconds, start_gap_m.
    """
    cell_deg = cell_size_deg(radius_m)
    start = F.unix_micros("start_date")
    spans = rides.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "activity_id",
        "athlete_id",
        start.alias("a"),
        (start + F.greatest(F.coalesce("elapsed_time", F.lit(0)), F.lit(0)) * 1_000_000).alias("b"),
        "lat",
        "lng",
    )
    level = F.lit(len(BUCKET_US) - 1)
    for number in reversed(range(len(BUCKET_US) - 1)):
        level = F.when(F.col("b") - F.col("a") <= BUCKET_US[number], number).otherwise(level)
    width = F.element_at(F.array(*[F.lit(w).cast("long") for w in BUCKET_US]), F.col("level") + 1)
    rows, columns = reach_cells(F.col("lat"), F.col("lng"), radius_m + 0.5, cell_deg)
    entered = (
        spans.select(F.struct("*").alias("first"), level.alias("level"), rows.alias("_rows"), columns.alias("_columns"))
        .select("*", F.explode(F.sequence(F.floor(F.col("first.a") / width), F.floor(F.col("first.b") / width))).alias("bucket"))
        .select("*", F.explode("_rows").alias("row"))
        .select("first", "level", "bucket", "row", F.explode("_columns").alias("column"))
    )
    row, column = cell_of(F.col("lat"), F.col("lng"), cell_deg)
    buckets = F.array(*[F.struct(F.lit(i).alias("level"), F.floor(F.col("a") / w).alias("bucket")) for i, w in enumerate(BUCKET_US)])
    looked_up = spans.select(F.struct("*").alias("second"), row.alias("row"), column.alias("column"), F.inline(buckets))
    met = entered.join(looked_up, ["level", "bucket", "row", "column"])
    in_order = (F.col("first.a") < F.col("second.a")) & (F.col("second.a") < F.col("first.b")) | (
        (F.col("first.a") == F.col("second.a")) & (F.col("first.activity_id") < F.col("second.activity_id"))
    )
    gap = F.round(haversine_m(F.col("first.lat"), F.col("first.lng"), F.col("second.lat"), F.col("second.lng"))).cast("long")
    pairs = met.where(in_order & (F.col("first.athlete_id") != F.col("second.athlete_id"))).select("first", "second", gap.alias("start_gap_m"))
    swap = F.col("first.activity_id") > F.col("second.activity_id")
    return pairs.where(F.col("start_gap_m") <= radius_m).select(
        F.least("first.activity_id", "second.activity_id").alias("activity_a"),
        F.greatest("first.activity_id", "second.activity_id").alias("activity_b"),
        F.when(swap, F.col("second.athlete_id")).otherwise(F.col("first.athlete_id")).alias("athlete_a"),
        F.when(swap, F.col("first.athlete_id")).otherwise(F.col("second.athlete_id")).alias("athlete_b"),
        ((F.least("first.b", "second.b") - F.col("second.a")) / 1e6).alias("overlap_seconds"),
        "start_gap_m",
    )

"""Popular tours: ordered sequences of places that many rides share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _passed_over(pattern: str, places: str, last: str) -> Column:
    """The places up to position ``last`` that are not in the pattern, each with the number of pattern places before it."""
    spots = F.transform(pattern, lambda p: F.array_position(places, p))
    before = F.transform(
        F.slice(places, 1, F.col(last)),
        lambda place, i: F.struct(F.size(F.filter(spots, lambda s: s <= i + 1)).alias("gap"), place.alias("place")),
    )
    return F.filter(before, lambda b: ~F.array_contains(pattern, b["place"]))


def frequent_sequences(rides: DataFrame, written: str, least: int = 3) -> DataFrame:
    """Every closed sequence of two or more places that ``least`` or more rides pass in that order.

    ``rides`` has activity_id, athlete_id and ``places``, an array without
    repeats in order of the visits; other places may lie between those of a
    sequence.  A sequence is closed when no place can be added to it, anywhere,
    without losing a ride.

    Sequences grow by one place per round, each round over the rides that still
    support one, and rides with the same places count as one row.  A sequence
    is given up, with all that would grow from it, once some place lies in the
    same gap of it on all of its rides, as no closed one can follow.  So a tour
    that is often repeated costs as many rounds as it has places, and not every
    choice among them.  Each round is written to the folder ``written``.

    Columns: places (the sequence), rides, athletes.
    """
    spark = rides.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{written}/{name}")
        return spark.read.parquet(f"{written}/{name}")

    rides = kept(rides.select("athlete_id", "places", F.sha2(F.array_join("places", ","), 256).alias("tour")), "rides")
    tours = rides.groupBy("tour").agg(F.first("places").alias("places"), F.count("*").alias("n"))
    rows = tours.select("tour", "places", "n", F.posexplode("places").alias("_at", "_place")).select(
        "tour", "places", "n", F.array("_place").alias("pattern"), (F.col("_at") + 1).alias("last")
    )
    closed: list[DataFrame] = []
    length = 1
    while True:
        counts = kept(rows.groupBy("pattern").agg(F.sum("n").alias("rides")).where(F.col("rides") >= least), f"counts{length}")
        frequent = kept(rows.join(counts, "pattern"), f"frequent{length}")
        if frequent.isEmpty():
            break
        skipped = frequent.select("pattern", "rides", "n", F.explode(_passed_over("pattern", "places", "last")).alias("_s"))
        hopeless = skipped.groupBy("pattern", "rides", "_s").agg(F.sum("n").alias("_n")).where("_n = rides").select("pattern").distinct()
        alive = kept(frequent.join(hopeless, "pattern", "left_anti"), f"alive{length}")
        later = F.slice("places", F.col("last") + 1, F.size("places"))
        longer = alive.select("*", F.posexplode(later).alias("_at", "_place"))
        if length > 1:
            open_ended = longer.groupBy("pattern", "rides", "_place").agg(F.sum("n").alias("_n")).where("_n = rides").select("pattern").distinct()
            closed.append(alive.join(open_ended, "pattern", "left_anti").select("pattern", "rides", "tour"))
        rows = longer.select("tour", "places", "n", F.concat("pattern", F.array("_place")).alias("pattern"), (F.col("last") + F.col("_at") + 1).alias("last"))
        length += 1
    if not closed:
        return spark.createDataFrame([], "places array<long>, rides long, athletes long")
    riders = rides.select("tour", "athlete_id").distinct()
    found = reduce(DataFrame.unionByName, closed).join(riders, "tour")
    return found.groupBy(F.col("pattern").alias("places"), "rides").agg(F.count_distinct("athlete_id").alias("athletes"))


def named_sequences(sequences: DataFrame, gazetteer: DataFrame, town: Column) -> DataFrame:
    """``sequences`` with the ids of their places as text and the ``town`` of each, in order."""
    stops = sequences.select("*", F.posexplode("places").alias("_at", "place_id")).join(gazetteer.select("place_id", town.alias("_town")), "place_id")
    named = stops.groupBy("places", "rides", "athletes").agg(F.array_sort(F.collect_list(F.struct("_at", "_town"))).alias("_t"))
    return named.select(
        F.array_join("places", ",").alias("sequence"),
        F.array_join(F.transform("_t", lambda t: t["_town"]), " → ").alias("towns"),
        F.size("places").alias("places"),
        "rides",
        "athletes",
    )

"""Rides that cover nearly the same ground, whatever places they are named after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotale.operators.tracks import point_cells


def covered_cells(cells_per_degree: int = 100) -> Column:
    """The distinct grid cells of a stream's points, each as one number; pairs with a null are skipped."""
    return F.array_distinct(point_cells(cells_per_degree))


def similar_rides(rides: DataFrame, written: str, percent: int = 50) -> DataFrame:
    """All pairs of rides that share at least ``percent`` of the cells that either covers.

    ``rides`` has activity_id, athlete_id and ``cells``, an array without
    repeats; rides without cells take no part.  Rides with the same cells are
    compared once, as one set.  Each set lists its cells from the rarest to the
    commonest.  Two similar sets must then share a cell among their first few,
    and how few follows from their sizes, so common cells are hardly ever
    looked up, and no similar pair is missed.  The sets are written to the
    folder ``written`` once and read by every later step.

    Columns: activity_a (the smaller id), activity_b, same_athlete,
    shared_cells, similarity.
    """
    spark = rides.sparkSession
    known = rides.where(F.size("cells") > 0).select("activity_id", "athlete_id", F.array_sort("cells").alias("cells"))
    keyed = known.withColumn("ground", F.sha2(F.array_join("cells", ","), 256))
    keyed.write.parquet(f"{written}/rides")
    keyed = spark.read.parquet(f"{written}/rides")
    sets = keyed.select("ground", "cells").dropDuplicates(["ground"])
    cells = sets.select("ground", F.explode("cells").alias("cell"))
    # From a table of its own, the counts leave Spark free to split the join at a common cell.
    cells.groupBy("cell").agg(F.count("*").alias("sets")).write.parquet(f"{written}/cells")
    common = spark.read.parquet(f"{written}/cells")
    ordered = cells.join(common, "cell").groupBy("ground").agg(F.array_sort(F.collect_list(F.struct("sets", "cell"))).alias("_c"))
    ordered.select("ground", F.transform("_c", lambda c: c["cell"]).alias("cells")).write.parquet(f"{written}/grounds")
    grounds = spark.read.parquet(f"{written}/grounds").withColumn("n", F.size("cells"))

    def first_cells(needed: Column, side: str) -> DataFrame:
        """Each set under the cells among which it must share one with a set that has ``needed`` of its cells."""
        return grounds.select(F.struct("n", "ground", "cells").alias(side), F.explode(F.slice("cells", 1, F.col("n") - needed + 1)).alias("cell"))

    # The smaller set of a pair must share more of its cells than the larger one.
    smaller = first_cells(F.ceil(F.col("n") * (2 * percent) / (100 + percent) - 1e-9).cast("int"), "s")
    larger = first_cells(F.ceil(F.col("n") * percent / 100 - 1e-9).cast("int"), "l")
    met = smaller.join(larger, "cell").where("(s.n, s.ground) < (l.n, l.ground)").where(F.col("s.n") * 100 >= F.col("l.n") * percent)
    both = F.array_intersect("s.cells", "l.cells")
    shared = met.select(F.col("s.ground").alias("ground_a"), F.col("l.ground").alias("ground_b"), "s.n", F.col("l.n").alias("m"), "cell", both.alias("both"))
    # A pair meets under each cell that both look up; the first one counts.
    counted = shared.where(F.get("both", 0) == F.col("cell")).select("ground_a", "ground_b", F.size("both").cast("long").alias("shared_cells"), "n", "m")
    union = F.col("n") + F.col("m") - F.col("shared_cells")
    alike = counted.where(F.col("shared_cells") * 100 >= union * percent).select(
        "ground_a", "ground_b", "shared_cells", (F.col("shared_cells") / union).alias("similarity")
    )
    same = grounds.select(F.col("ground").alias("ground_a"), F.col("ground").alias("ground_b"), F.col("n").cast("long").alias("shared_cells"), F.lit(1.0).alias("similarity"))
    a, b = (keyed.select(F.col("ground").alias(f"ground_{x}"), F.struct("activity_id", "athlete_id").alias(x)) for x in "ab")
    pairs = alike.unionByName(same).join(a, "ground_a").join(b, "ground_b")
    return pairs.where("ground_a != ground_b or a.activity_id < b.activity_id").select(
        F.least("a.activity_id", "b.activity_id").alias("activity_a"),
        F.greatest("a.activity_id", "b.activity_id").alias("activity_b"),
        (F.col("a.athlete_id") == F.col("b.athlete_id")).alias("same_athlete"),
        "shared_cells",
        "similarity",
    )

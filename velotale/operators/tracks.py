"""GPS tracks: newest stream per activity, point rows, thinning and track figures.

A track row holds the whole stream as ``latlng.data``, an ordered array of
``[lat, lng]`` pairs.  Work that only needs one stream at a time (thinning,
path length, quality counts) is done with array functions on that row, so
it never shuffles; point rows are produced only where a job needs them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotale.functions.geo import REGION_BOX, Box, haversine_m
from velotale.operators.common import newest_per_key

PAIRS = "latlng.data"


def latest_tracks(tracks: DataFrame) -> DataFrame:
    """One row per activity: its newest fetched track."""
    return newest_per_key(tracks, ["activity_id"], ["fetched_at"])


def indexed_pairs(data: Column | None = None) -> Column:
    """The stream as an array of ``struct(seq, lat, lng)`` with 0-based positions."""
    src = F.col(PAIRS) if data is None else data
    return F.transform(
        src,
        lambda p, i: F.struct(i.alias("seq"), F.get(p, 0).alias("lat"), F.get(p, 1).alias("lng")),
    )


def track_points(latest: DataFrame) -> DataFrame:
    """Explode each stream into point rows: activity_id, athlete_id, seq, n_points, lat, lng.

    Null or empty streams give no rows; pairs with a null value and repeated
    pairs are kept.
    """
    return latest.select(
        "activity_id",
        "athlete_id",
        F.array_size(PAIRS).alias("n_points"),
        F.posexplode(PAIRS).alias("seq", "_pair"),
    ).select(
        "activity_id",
        "athlete_id",
        "seq",
        "n_points",
        F.get("_pair", 0).alias("lat"),
        F.get("_pair", 1).alias("lng"),
    )


def fixed_stride_keep(seq: Column, n_points: Column, keep_all_upto: int = 20, stride: int = 10) -> Column:
    """Streams of more than ``keep_all_upto`` points keep every ``stride``-th point from the first."""
    return (n_points <= keep_all_upto) | (F.pmod(seq, F.lit(stride)) == 0)


def adaptive_stride_keep(seq: Column, n_points: Column, k: int = 10) -> Column:
    """Streams of more than ``k`` points keep every ``floor(n/k)``-th point from the first."""
    step = F.greatest(F.floor(n_points / F.lit(k)), F.lit(1))
    return (n_points <= k) | (F.pmod(seq, step) == 0)


def thinned(keep: Callable[[Column, Column], Column] = fixed_stride_keep, box: Box | None = None) -> dict[str, Column]:
    """What most jobs need of a stream, as columns of the track row: ``n_points`` and the ``kept`` points.

    Taken before tracks are shuffled, so that whole streams stay where they
    were read.  ``kept`` holds ``struct(seq, lat, lng)``; with ``box`` only
    points inside it.
    """
    n = F.array_size(PAIRS)

    def wanted(p: Column) -> Column:
        return keep(p["seq"], n) if box is None else keep(p["seq"], n) & box.contains(p["lat"], p["lng"])

    return {"n_points": n, "kept": F.filter(indexed_pairs(), wanted)}


def thinned_points(tracks: DataFrame) -> DataFrame:
    """Point rows of tracks that carry the columns of :func:`thinned`."""
    return tracks.select("activity_id", "athlete_id", "n_points", F.explode("kept").alias("_p")).select(
        "activity_id", "athlete_id", "_p.seq", "n_points", "_p.lat", "_p.lng"
    )


def sample_fixed_stride(points: DataFrame, keep_all_upto: int = 20, stride: int = 10) -> DataFrame:
    """Thin point rows with :func:`fixed_stride_keep`; points are numbered before any filter."""
    return points.where(fixed_stride_keep(F.col("seq"), F.col("n_points"), keep_all_upto, stride))


def sample_adaptive_stride(points: DataFrame, k: int = 10) -> DataFrame:
    """Thin point rows with :func:`adaptive_stride_keep`."""
    return points.where(adaptive_stride_keep(F.col("seq"), F.col("n_points"), k))


def filter_bbox(points: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Keep points with non-null coordinates inside ``box``, edges included."""
    return points.where(box.contains(F.col("lat"), F.col("lng")))


def _pair_broken(p: Column) -> Column:
    return p.isNull() | (F.array_size(p) != 2) | F.exists(p, lambda v: v.isNull())


def track_quality(tracks: DataFrame, box: Box = REGION_BOX) -> DataFrame:
    """Validation figures of each activity's newest stream, with the number of fetches.

    The figures are taken from every stream where it was read; the fetch count
    and the newest-row pick then share one shuffle of small rows.
    """
    data = F.col(PAIRS)
    in_box = F.filter(data, lambda p: F.coalesce(box.contains(F.get(p, 0), F.get(p, 1)), F.lit(False)))
    figures = tracks.select(
        "activity_id",
        "fetched_at",
        F.col("latlng").isNotNull().alias("has_stream"),
        F.coalesce(F.array_size(data), F.lit(0)).alias("n_points"),
        F.coalesce(F.array_size(F.filter(data, _pair_broken)), F.lit(0)).alias("broken_pairs"),
        F.coalesce(F.array_size(in_box), F.lit(0)).alias("in_box"),
        "resolution",
    )
    by_id = Window.partitionBy("activity_id")
    newest = by_id.orderBy(F.col("fetched_at").desc())
    rows = figures.select("*", F.count("*").over(by_id).cast("int").alias("fetches"), F.row_number().over(newest).alias("_rn"))
    return rows.where("_rn = 1").select(
        "activity_id", "fetches", "has_stream", "n_points", "broken_pairs", "in_box", "resolution"
    )


def path_length_m(data: Column | None = None) -> Column:
    """Great-circle length of a stream over consecutive pairs, skipping pairs with a null value."""
    src = F.col(PAIRS) if data is None else data
    valid = F.filter(src, lambda p: ~_pair_broken(p))
    n = F.array_size(valid)
    steps = F.zip_with(
        F.slice(valid, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(valid, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: haversine_m(F.get(a, 0), F.get(a, 1), F.get(b, 0), F.get(b, 1)),
    )
    return F.aggregate(steps, F.lit(0.0), lambda acc, d: acc + d)


def track_length_check(ride_lengths: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Compare each ride's GPS path length with its recorded distance; flag large disagreements.

    ``ride_lengths`` holds one row per ride with its newest stream's
    ``n_points`` and ``path_m`` and its recorded ``distance``; rides whose
    stream has fewer than two pairs are skipped.
    """
    recorded = F.col("recorded_m")
    ratio = F.when(recorded.isNotNull() & (recorded != 0), F.col("path_m") / recorded)
    return (
        ride_lengths.where("n_points >= 2")
        .select("activity_id", "path_m", F.col("distance").alias("recorded_m"))
        .withColumn("ratio", ratio)
        .withColumn("suspect", F.col("ratio").isNull() | (F.col("ratio") < low) | (F.col("ratio") > high))
    )


def point_cells(cells_per_degree: int = 100) -> Column:
    """The grid cell of each of a stream's points as one number, row times 2^32 plus column; pairs with a null are skipped."""
    known = F.filter(PAIRS, lambda p: F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())

    def cell(p: Column) -> Column:
        row, column = (F.floor(F.get(p, i) * cells_per_degree).cast("long") for i in (0, 1))
        return row * F.lit(1 << 32) + column

    return F.transform(known, cell)


def ride_heatmap(ride_points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Point, ride and athlete counts per grid cell of ``1 / cells_per_degree`` degrees."""
    return cell_counts(
        ride_points.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
            F.floor(F.col("lat") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("lng") * cells_per_degree).cast("int").alias("cell_lng"),
            "activity_id",
            "athlete_id",
        )
    )


def stream_heatmap(rides: DataFrame) -> DataFrame:
    """As :func:`ride_heatmap`, from one row per ride with its :func:`point_cells` as ``cells``."""
    points = rides.select("activity_id", "athlete_id", F.explode("cells").alias("_c"))
    # Columns lie between -2^31 and 2^31, so the nearest multiple of 2^32 is the row's.
    row = F.shiftright(F.col("_c") + F.lit(1 << 31), 32)
    column = F.col("_c") - row * F.lit(1 << 32)
    return cell_counts(points.select(row.cast("int").alias("cell_lat"), column.cast("int").alias("cell_lng"), "activity_id", "athlete_id"))


def cell_counts(points: DataFrame) -> DataFrame:
    """Points, rides and athletes per cell (cell_lat, cell_lng) from one row per point.

    Points are first combined per (cell, ride), which collapses a ride's
    points map-side; the per-cell counts then work on ride rows only.
    """
    per_ride = points.groupBy("cell_lat", "cell_lng", "activity_id", "athlete_id").agg(F.count("*").alias("_pts"))
    # One row per (cell, ride): rides are a plain count, only athletes need a distinct count.
    return per_ride.groupBy("cell_lat", "cell_lng").agg(
        F.sum("_pts").alias("points"),
        F.count("*").alias("rides"),
        F.count_distinct("athlete_id").alias("athletes"),
    )


def athlete_home_region(ride_starts: DataFrame, box: Box = REGION_BOX, share_over: float = 0.5) -> DataFrame:
    """Whether each athlete's rides mostly start inside ``box``, judged by ``lat`` and ``lng`` of each track's first pair."""
    starts = ride_starts.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return (
        starts.groupBy("athlete_id")
        .agg(F.count("*").alias("rides_counted"), F.count_if(box.contains(F.col("lat"), F.col("lng"))).alias("in_box"))
        .withColumn("share", F.col("in_box") / F.col("rides_counted"))
        .withColumn("mostly_inside", F.col("share") > share_over)
    )


def ride_track_status(rides_with_tracks: DataFrame) -> DataFrame:
    """Split rides by their newest track: 'no_track', 'no_stream' (null stream) or 'with_track'.

    ``rides_with_tracks`` holds one row per ride with ``has_track`` and the
    newest track's ``has_stream`` and ``n_points``.
    """
    streamed = F.coalesce("has_stream", F.lit(False))
    status = F.when(~F.col("has_track"), "no_track").when(~streamed, "no_stream").otherwise("with_track")
    return rides_with_tracks.select("activity_id", "athlete_id", status.alias("status"), F.when(streamed, F.col("n_points")).alias("n_points"))

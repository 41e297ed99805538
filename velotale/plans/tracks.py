"""Track jobs: point tables, thinning, box filter and per-stream figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.functions.geo import REGION_BOX
from velotale.operators import lines
from velotale.operators import tracks as T
from velotale.operators.similarity import covered_cells
from velotale.operators.similarity import similar_rides as find_similar
from velotale.plans.landed import Landed, cols
from velotale.session import run_dir
from velotale.sources.sinks import read_json, write_json, write_parquet

POINT_COLUMNS = "activity_id, athlete_id, seq, n_points, lat, lng"


def write_track_points(spark: SparkSession, base: str, out: str) -> str:
    """Explode every activity's newest stream into point rows and write them under ``out``."""
    write_parquet(cols(Landed(spark, base).points(), POINT_COLUMNS), out)
    return out


def track_points(spark: SparkSession, base: str) -> DataFrame:
    """The written point table of every activity's newest stream."""
    path = write_track_points(spark, base, run_dir(spark, "track_points"))
    return cols(spark.read.parquet(path), POINT_COLUMNS)


def sample_fixed_stride(spark: SparkSession, base: str) -> DataFrame:
    """Points kept by the fixed stride: all of short streams, every tenth of longer ones."""
    return cols(T.thinned_points(Landed(spark, base).latest_tracks(**T.thinned())), "activity_id, seq, n_points, lat, lng")


def sample_adaptive_stride(spark: SparkSession, base: str) -> DataFrame:
    """Points kept by the adaptive stride for about ten points per stream."""
    return cols(T.thinned_points(Landed(spark, base).latest_tracks(**T.thinned(T.adaptive_stride_keep))), "activity_id, seq, n_points, lat, lng")


def filter_bbox(spark: SparkSession, base: str) -> DataFrame:
    """Points inside the region box, edges included."""
    return cols(Landed(spark, base).points_in(REGION_BOX), "activity_id, seq, lat, lng")


def track_quality(spark: SparkSession, base: str) -> DataFrame:
    """Validation figures of each activity's newest stream."""
    return T.track_quality(Landed(spark, base).table("tracks"))


def track_length_check(spark: SparkSession, base: str) -> DataFrame:
    """GPS path length against recorded distance per ride."""
    lengths = Landed(spark, base).ride_tracks(n_points=F.array_size(T.PAIRS), path_m=T.path_length_m())
    return T.track_length_check(lengths)


def ride_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Point, ride and athlete counts per 0.01-degree cell over all ride points."""
    return T.stream_heatmap(Landed(spark, base).ride_tracks(cells=T.point_cells()))


def athlete_home_region(spark: SparkSession, base: str) -> DataFrame:
    """Whether each athlete's rides mostly start inside the region box."""
    first = F.get(F.col(T.PAIRS), 0)
    return T.athlete_home_region(Landed(spark, base).ride_tracks(lat=F.get(first, 0), lng=F.get(first, 1)))


def ride_track_status(spark: SparkSession, base: str) -> DataFrame:
    """Rides split by whether their newest track holds a GPS stream."""
    measures = {"has_stream": F.col("latlng").isNotNull(), "n_points": F.array_size(T.PAIRS)}
    return T.ride_track_status(Landed(spark, base).rides_with_tracks(**measures))


def similar_rides(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of rides that share at least half of the ground that either covers, in cells of 0.01 degrees."""
    rides = Landed(spark, base).ride_tracks(cells=covered_cells()).select("activity_id", "athlete_id", "cells")
    return find_similar(rides, run_dir(spark, "similar_rides"))


def write_map_lines(spark: SparkSession, base: str, out: str, bound_m: float = 50.0) -> None:
    """Write every ride's line as GeoJSON features, one per text line, under ``out``."""
    rides = Landed(spark, base).ride_tracks(pairs=lines.known_pairs())
    write_json(lines.line_features(rides, bound_m), out)


def simplified_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Every ride as a light map line within 50 m of its track, written as GeoJSON and read back."""
    out = run_dir(spark, "simplified_tracks")
    write_map_lines(spark, base, out)
    return read_json(spark, out, lines.FEATURE_SCHEMA).select("properties.*", F.col("geometry.coordinates").alias("line"))

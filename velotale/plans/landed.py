"""Access to the landed tables of one folder, with the derived tables most jobs share."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.functions.geo import Box
from velotale.operators.activities import filter_rides, latest_versions
from velotale.operators.places import BandRules
from velotale.operators.routes import DefaultRoute
from velotale.operators.tracks import PAIRS, latest_tracks, thinned, thinned_points, track_points
from velotale.sources.tables import read_table


@dataclass
class Landed:
    """The tables under ``base``; every accessor builds a lazy DataFrame."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def current(self) -> DataFrame:
        """Newest landed version of every activity."""
        return latest_versions(self.table("activities"))

    def rides(self) -> DataFrame:
        return filter_rides(self.current())

    def latest_tracks(self, **measures: Column) -> DataFrame:
        """Newest track of every activity; with ``measures``, these columns instead of the whole stream."""
        tracks = self.table("tracks")
        if measures:
            tracks = tracks.select("activity_id", "athlete_id", "fetched_at", *[c.alias(n) for n, c in measures.items()])
        return latest_tracks(tracks)

    def points(self) -> DataFrame:
        """Point rows of every activity's newest stream."""
        return track_points(self.latest_tracks())

    def points_in(self, box: Box) -> DataFrame:
        """Point rows of every newest stream that lie inside ``box``; other points are dropped where they are read."""
        return thinned_points(self.latest_tracks(**thinned(lambda seq, n_points: F.lit(True), box)))

    def rides_with_tracks(self, **measures: Column) -> DataFrame:
        """Every current ride with its newest track, if any: one row per ride.

        Columns: activity_id, athlete_id, distance, has_track, fetched_at and
        the ``measures`` taken from each stream where it was read, or the whole
        ``latlng`` without them.  The pick of the newest track reuses the
        join's partitioning.
        """
        rides = self.rides().select("activity_id", "athlete_id", "distance")
        wanted = [c.alias(n) for n, c in measures.items()] or ["latlng"]
        tracks = self.table("tracks").select("activity_id", "fetched_at", *wanted, F.lit(True).alias("has_track"))
        joined = rides.join(tracks, "activity_id", "left").withColumn("has_track", F.coalesce("has_track", F.lit(False)))
        return latest_tracks(joined)

    def ride_tracks(self, **measures: Column) -> DataFrame:
        """Newest track of every current ride that has one, with the ride's athlete and distance."""
        return self.rides_with_tracks(**measures).where("has_track")

    def ride_starts(self) -> DataFrame:
        """Every current ride with the first pair of its newest track as ``lat`` and ``lng``."""
        first = F.get(PAIRS, 0)
        starts = self.latest_tracks(lat=F.get(first, 0), lng=F.get(first, 1)).select("activity_id", "lat", "lng")
        return self.rides().select("activity_id", "athlete_id", "start_date", "elapsed_time").join(starts, "activity_id")

    def ride_points(self) -> DataFrame:
        """Point rows of the newest stream of every current ride."""
        return track_points(self.ride_tracks())

    def band_rules(self) -> BandRules:
        return BandRules.from_table(self.table("lat_bands"))

    def default_route(self) -> DefaultRoute:
        return DefaultRoute.from_table(self.table("fallback_places"))

    def gazetteer(self) -> DataFrame:
        return self.table("gazetteer")

    def completions(self) -> DataFrame:
        return self.table("completions")


def cols(df: DataFrame, names: str) -> DataFrame:
    """Select ``names`` (comma separated) in that order."""
    return df.select(*[F.col(c.strip()) for c in names.split(",")])

"""Route jobs: latest-ride routes with fallback and everything derived from them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.operators import routes as R
from velotale.operators.activities import latest_ride as pick_latest_ride
from velotale.operators.common import newest_per_key
from velotale.operators.tracks import adaptive_stride_keep, thinned, thinned_points
from velotale.plans.landed import Landed, cols
from velotale.plans.places import ride_nearest_route

# Story themes requested per route; the last one has no template of its own.
REQUESTED_THEMES: tuple[str, ...] = ("golden_age", "modern", "war_liberation", "wartime")


def latest_routes(spark: SparkSession, base: str, fallback: bool = True) -> DataFrame:
    """Routes of every athlete (N=5 newest activities, first 10 places), towns array included."""
    t = Landed(spark, base)
    return R.latest_ride_routes(
        t.table("athletes"), t.current(), t.table("tracks"), t.band_rules(), t.default_route(), n=5, k=10, fallback=fallback
    )


def latest_ride_route(spark: SparkSession, base: str) -> DataFrame:
    """Which places did each athlete pass on their latest ride, in order (or the default route, and why)?"""
    return cols(latest_routes(spark, base), "athlete_id, activity_id, data_source, fallback_reason, location_count, route")


def fallback_route(spark: SparkSession, base: str) -> DataFrame:
    """One row per route stop, default stops substituted where a ride yields no places."""
    t = Landed(spark, base)
    return R.fallback_route(latest_routes(spark, base), t.default_route())


def route_places(spark: SparkSession, base: str) -> DataFrame:
    """Each athlete's route as ordered stop rows with the region's country."""
    routes = latest_routes(spark, base).select("athlete_id", F.split("route", ", ").alias("towns"))
    return R.route_places(routes)


def _stop_towns(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete, the route's names ordered by stop number (from the stop rows)."""
    stops = route_places(spark, base)
    return stops.groupBy("athlete_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("stop_no", "town"))), lambda s: s["town"]).alias("towns")
    )


def route_string(spark: SparkSession, base: str) -> DataFrame:
    """Each route as prompt text and display label."""
    return R.route_string(_stop_towns(spark, base))


def route_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first three stops of each route, with an ellipsis when there are more."""
    return R.route_preview(_stop_towns(spark, base))


def distinct_places(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (country, town) pairs over all routes with their first stop."""
    return R.distinct_places(route_places(spark, base))


def place_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total route stops against distinct (country, town) pairs."""
    return R.place_counts(route_places(spark, base))


def theme_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Each athlete's route paired with each requested theme and its template."""
    return R.theme_fanout(latest_routes(spark, base), REQUESTED_THEMES)


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per route: distinct places, themes requested and data source."""
    routes = latest_routes(spark, base)
    stops = routes.select("athlete_id", "data_source", F.split("route", ", ").alias("towns"))
    return R.run_summary(stops, R.theme_fanout(routes, REQUESTED_THEMES))


def nearest_place_routes(spark: SparkSession, base: str, n: int = 20, k: int = 10) -> DataFrame:
    """Per athlete: latest ride among ``n`` newest activities and its nearest-place route, with fallback.

    Columns: athlete_id, activity_id, data_source, fallback_reason,
    has_track, total_gps_points, towns, location_count, route.
    """
    t = Landed(spark, base)
    rides = pick_latest_ride(t.current(), n).select("athlete_id", "activity_id")

    def keep(seq: Column, n_points: Column) -> Column:
        return adaptive_stride_keep(seq, n_points, k)

    trk = t.table("tracks").select("activity_id", "fetched_at", *[c.alias(n) for n, c in thinned(keep).items()]).join(rides.select("activity_id"), "activity_id", "left_semi")
    ride_tracks = newest_per_key(trk, ["activity_id"], ["fetched_at"]).select(
        "activity_id", "n_points", "kept", F.lit(True).alias("_track_row")
    )
    chosen = rides.join(ride_tracks, "activity_id", "left")
    routes = ride_nearest_route(
        t, thinned_points(chosen), ("activity_id", "athlete_id"), trim_names=True, k=k
    )
    base_rows = (
        t.table("athletes")
        .select("athlete_id")
        .join(chosen, "athlete_id", "left")
        .join(routes.drop("activity_id"), "athlete_id", "left")
    )
    n_pairs = F.col("n_points")
    reason = (
        F.when(F.col("activity_id").isNull(), "no_ride")
        .when(F.coalesce(n_pairs, F.lit(0)) == 0, "no_gps")
        .when(F.coalesce(F.array_size("towns"), F.lit(0)) == 0, "no_places")
    )
    routed = base_rows.select(
        "athlete_id",
        "activity_id",
        F.coalesce("_track_row", F.lit(False)).alias("has_track"),
        n_pairs.alias("total_gps_points"),
        F.coalesce("towns", F.array().cast("array<string>")).alias("_towns"),
        reason.alias("fallback_reason"),
    )
    is_fallback = F.col("fallback_reason").isNotNull()
    towns = F.when(is_fallback, t.default_route().towns()).otherwise(F.col("_towns"))
    return routed.select(
        "athlete_id",
        "activity_id",
        F.when(is_fallback, "fallback").otherwise("gps").alias("data_source"),
        "fallback_reason",
        "has_track",
        "total_gps_points",
        towns.alias("towns"),
    ).select("*", F.array_size("towns").alias("location_count"), F.array_join("towns", ", ").alias("route"))


def latest_ride_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete: latest ride among 20, its nearest-place route and point count."""
    return cols(
        nearest_place_routes(spark, base),
        "athlete_id, activity_id, data_source, fallback_reason, total_gps_points, location_count, route",
    )


def route_summary_choices(
    spark: SparkSession, base: str, use_real_data: bool = True, use_fallback: bool = True
) -> DataFrame:
    """The latest-ride summary with real rides left out, or without the default route.

    Without real data every athlete gets the default route with the reason
    ``disabled`` and no ride is looked at; without the fallback, athletes who
    would get the default route have no row.
    """
    if use_real_data:
        rows = latest_ride_summary(spark, base)
    else:
        t = Landed(spark, base)
        towns = t.default_route().towns()
        rows = t.table("athletes").select(
            "athlete_id",
            F.lit(None).cast("long").alias("activity_id"),
            F.lit("fallback").alias("data_source"),
            F.lit("disabled").alias("fallback_reason"),
            F.lit(None).cast("int").alias("total_gps_points"),
            F.array_size(towns).alias("location_count"),
            F.array_join(towns, ", ").alias("route"),
        )
    return rows if use_fallback else rows.where("data_source = 'gps'")


def summary_switches(spark: SparkSession, base: str) -> DataFrame:
    """The latest-ride summary under each setting of its two switches."""
    parts = []
    for real in (True, False):
        # With the fallback off, rows of the default route are left out; so both settings come from one computation.
        settings = F.when(F.col("data_source") == "gps", F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
        rows = route_summary_choices(spark, base, real)
        parts.append(rows.select(F.lit(real).alias("use_real_data"), F.explode(settings).alias("use_fallback"), "*"))
    return reduce(DataFrame.unionByName, parts)


def route_summaries(spark: SparkSession, base: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """The route summary record per athlete, stamped with one time for the whole run.

    ``generated_at`` is injected for reproducible output; without it the
    run's local time is taken once (Spark evaluates it once per query).
    """
    stamp = F.lit(generated_at).cast("timestamp_ntz") if generated_at else F.localtimestamp()
    r = nearest_place_routes(spark, base)
    found = F.col("has_track")
    return r.select(
        "athlete_id",
        "data_source",
        F.col("towns").alias("locations"),
        "location_count",
        F.when(found, F.col("activity_id")).alias("activity_id"),
        F.when(found, F.col("total_gps_points")).alias("total_gps_points"),
        "fallback_reason",
        stamp.alias("generated_at"),
    )


# The fixed run time of route_summary, so reruns compare equal.
SUMMARY_TIME = dt.datetime(2024, 2, 1, 12, 0, 0, 1)


def route_summary(spark: SparkSession, base: str) -> DataFrame:
    """Route summary records stamped with a fixed run time."""
    return route_summaries(spark, base, SUMMARY_TIME)

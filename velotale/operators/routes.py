"""Routes: the ordered places of each athlete's latest ride, with a default route as fallback.

A route row keeps its towns as an ordered array (``towns``); strings,
per-stop rows and labels are derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotale.functions.geo import REGION_BOX
from velotale.operators.activities import RIDE_TYPES, latest_ride
from velotale.operators.common import newest_per_key
from velotale.operators.places import BandRules, banded_route
from velotale.operators.tracks import thinned

# Country given to stops resolved from GPS points.
REGION_COUNTRY = "Lowmere"

# Story themes: the three with their own template, and the default template.
STORY_THEMES: tuple[str, ...] = ("golden_age", "modern", "war_liberation")
DEFAULT_THEME = "golden_age"

PROMPT_SEPARATOR = ", "
LABEL_SEPARATOR = " → "


@dataclass(frozen=True)
class DefaultRoute:
    """The stops used when an athlete has no usable ride, in stop order."""

    stops: tuple[tuple[int, str, str], ...]

    @classmethod
    def from_table(cls, fallback_places: DataFrame) -> "DefaultRoute":
        """The route of a configuration table, of any number of rows."""
        rows = fallback_places.collect()
        return cls(tuple(sorted((r["stop_no"], r["country"], r["town"]) for r in rows)))

    def towns(self) -> Column:
        return F.array(*[F.lit(t) for _, _, t in self.stops]).cast("array<string>")

    def countries(self) -> Column:
        return F.array(*[F.lit(c) for _, c, _ in self.stops]).cast("array<string>")


def latest_ride_routes(
    athletes: DataFrame,
    current: DataFrame,
    tracks: DataFrame,
    rules: BandRules,
    default_route: DefaultRoute,
    n: int | None = 5,
    k: int = 10,
    fallback: bool = True,
    types: Sequence[str] = RIDE_TYPES,
) -> DataFrame:
    """One route per athlete: the band-assigned places of their latest ride, or the default route.

    Columns: athlete_id, activity_id, data_source ('gps' or 'fallback'),
    fallback_reason (no_ride, no_gps, no_places or null), towns,
    location_count, route (towns joined with ', ').  With ``fallback`` off
    athletes without places have no row.
    """
    rides = latest_ride(current, n, types).select("athlete_id", "activity_id")
    # Streams are thinned where they are read; only the kept points are shuffled.
    points = tracks.select("activity_id", "fetched_at", *[c.alias(n) for n, c in thinned(box=REGION_BOX).items()])
    ride_tracks = newest_per_key(
        rides.join(points, "activity_id", "left"), ["activity_id"], ["fetched_at"]
    )
    base = athletes.select("athlete_id").join(ride_tracks.drop("fetched_at"), "athlete_id", "left")
    _, towns = banded_route(F.col("activity_id"), rules, k, F.col("kept"))
    reason = (
        F.when(F.col("activity_id").isNull(), "no_ride")
        .when(F.coalesce("n_points", F.lit(0)) == 0, "no_gps")
        .when(F.array_size(F.col("_towns")) == 0, "no_places")
    )
    routed = base.select("athlete_id", "activity_id", "n_points", towns.alias("_towns")).withColumn(
        "fallback_reason", reason
    )
    if not fallback:
        routed = routed.where(F.col("fallback_reason").isNull())
    return _finish_route(routed, default_route)


def _finish_route(routed: DataFrame, default_route: DefaultRoute) -> DataFrame:
    is_fallback = F.col("fallback_reason").isNotNull()
    final = F.when(is_fallback, default_route.towns()).otherwise(F.col("_towns"))
    return routed.select(
        "athlete_id",
        "activity_id",
        F.when(is_fallback, "fallback").otherwise("gps").alias("data_source"),
        "fallback_reason",
        final.alias("towns"),
    ).select("*", F.array_size("towns").alias("location_count"), F.array_join("towns", PROMPT_SEPARATOR).alias("route"))


def fallback_route(routes: DataFrame, default_route: DefaultRoute, country: str = REGION_COUNTRY) -> DataFrame:
    """One row per route stop: stop_no, country, town, data_source, fallback_reason.

    Stops of the default route carry their own country; GPS stops carry ``country``.
    """
    countries = F.when(F.col("fallback_reason").isNotNull(), default_route.countries())
    return routes.select(
        "athlete_id", "data_source", "fallback_reason", countries.alias("_c"), F.posexplode("towns").alias("_pos", "town")
    ).select(
        "athlete_id",
        (F.col("_pos") + 1).alias("stop_no"),
        F.coalesce(F.get("_c", F.col("_pos")), F.lit(country)).alias("country"),
        "town",
        "data_source",
        "fallback_reason",
    )


def route_places(routes: DataFrame, country: str = REGION_COUNTRY, key: str = "athlete_id") -> DataFrame:
    """Turn each route into ordered stop rows with a constant country, keeping order and repeats."""
    return routes.select(key, F.posexplode("towns").alias("_pos", "town")).select(
        key, (F.col("_pos") + 1).alias("stop_no"), F.lit(country).alias("country"), "town"
    )


def route_string(routes: DataFrame, key: str = "athlete_id") -> DataFrame:
    """The route as prompt text (', ' separated) and display label (' → ' separated)."""
    return routes.select(
        key,
        F.array_join("towns", PROMPT_SEPARATOR).alias("prompt_route"),
        F.array_join("towns", LABEL_SEPARATOR).alias("label"),
    )


def preview(towns: Column, shown: int = 3) -> Column:
    """The first ``shown`` names joined by ' → ', then '...' when there are more."""
    head = F.array_join(F.slice(towns, 1, shown), LABEL_SEPARATOR)
    return F.concat(head, F.when(F.array_size(towns) > shown, F.lit("...")).otherwise(F.lit("")))


def route_preview(routes: DataFrame, key: str = "athlete_id") -> DataFrame:
    """A short route label per route."""
    return routes.select(key, preview(F.col("towns")).alias("preview"))


def distinct_places(stops: DataFrame) -> DataFrame:
    """Distinct (country, town) pairs, compared exactly, with the first (athlete_id, stop_no) holding each."""
    return stops.groupBy("country", "town").agg(F.min(F.struct("athlete_id", "stop_no")).alias("_f")).select(
        "country", "town", F.col("_f.athlete_id").alias("first_athlete_id"), F.col("_f.stop_no").alias("first_stop_no")
    )


def place_counts(stops: DataFrame) -> DataFrame:
    """Total stop rows against distinct (country, town) pairs."""
    return stops.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("country", "town").alias("distinct_places"),
    )


def theme_fanout(
    routes: DataFrame, themes: Sequence[str], known: Sequence[str] = STORY_THEMES, default: str = DEFAULT_THEME
) -> DataFrame:
    """Pair each route with each requested theme; unknown themes use the default template.

    Themes are a literal array exploded per row, so no cross join is planned.
    """
    return routes.select("athlete_id", F.explode(F.array(*[F.lit(t) for t in themes])).alias("story_type")).select(
        "athlete_id",
        "story_type",
        F.when(F.col("story_type").isin(list(known)), F.col("story_type")).otherwise(F.lit(default)).alias("template"),
    )


def run_summary(routes: DataFrame, fanout: DataFrame) -> DataFrame:
    """Per route: distinct places, themes requested and the data source."""
    themes = fanout.groupBy("athlete_id").agg(F.count("*").cast("int").alias("theme_count"))
    return routes.select(
        "athlete_id", F.array_size(F.array_distinct("towns")).alias("place_count"), "data_source"
    ).join(themes, "athlete_id", "left").select(
        "athlete_id", "place_count", F.coalesce("theme_count", F.lit(0)).alias("theme_count"), "data_source"
    )

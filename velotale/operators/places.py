"""From GPS points to places: latitude bands, seeded town picks, nearest gazetteer place.

Two lookups exist.  The band lookup reproduces a coarse rule: the latitude
alone selects a band and a seeded hash picks one of the band's candidate
towns; it ignores longitude and is not geography.  The nearest-place lookup
is a real reverse geocoder against a gazetteer within a radius.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotale.functions.geo import EARTH_RADIUS_M, REGION_BOX, Box, haversine_m
from velotale.functions.hashing import seeded_pick
from velotale.functions.text import strip_ws
from velotale.operators.tracks import thinned

# Seed of the town pick, so reruns assign the same towns.
PLACE_SEED = 42


@dataclass(frozen=True)
class BandRules:
    """Latitude bands in priority order plus the default candidates.

    Bands are inclusive and may share edges; a latitude on a shared edge
    takes the band with the smallest priority.  The rules come from the
    small ``lat_bands`` table and become literals of one CASE expression,
    so the lookup is a projection inside the generated code, not a join.
    """

    bands: tuple[tuple[int, float, float, tuple[str, ...]], ...]
    default: tuple[str, ...]

    @classmethod
    def from_table(cls, lat_bands: DataFrame) -> "BandRules":
        """The rules of a configuration table, of any number of rows."""
        rows = lat_bands.collect()
        bands = sorted(
            (r["priority"], r["min_lat"], r["max_lat"], tuple(r["candidates"]))
            for r in rows
            if not r["is_default"] and r["min_lat"] is not None and r["max_lat"] is not None
        )
        defaults = sorted((r["priority"], tuple(r["candidates"])) for r in rows if r["is_default"])
        return cls(tuple(bands), defaults[0][1] if defaults else ())

    def band(self, lat: Column) -> Column:
        """Priority of the first band holding ``lat``; null when none does."""
        expr = None
        for priority, lo, hi, _ in self.bands:
            cond = (lat >= F.lit(lo)) & (lat <= F.lit(hi))
            expr = F.when(cond, F.lit(priority)) if expr is None else expr.when(cond, F.lit(priority))
        return F.lit(None).cast("int") if expr is None else expr

    def candidates(self, band: Column) -> Column:
        """Candidate towns of ``band``, or the default towns when ``band`` is null."""
        default = F.array(*[F.lit(t) for t in self.default]) if self.default else F.array().cast("array<string>")
        expr = None
        for priority, _, _, names in self.bands:
            arr = F.array(*[F.lit(t) for t in names])
            cond = band == F.lit(priority)
            expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
        return default if expr is None else expr.otherwise(default)

    def candidates_for_lat(self, lat: Column) -> Column:
        """Same as ``candidates(band(lat))``, testing each range once."""
        default = F.array(*[F.lit(t) for t in self.default]) if self.default else F.array().cast("array<string>")
        expr = None
        for _, lo, hi, names in self.bands:
            arr = F.array(*[F.lit(t) for t in names])
            cond = (lat >= F.lit(lo)) & (lat <= F.lit(hi))
            expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
        return default if expr is None else expr.otherwise(default)

    def town(self, activity_id: Column, seq: Column, lat: Column, seed: int = PLACE_SEED) -> Column:
        """The seeded pick among the candidates of the band of ``lat``."""
        return seeded_pick(self.candidates_for_lat(lat), seed, activity_id, seq)


def match_lat_band(points: DataFrame, rules: BandRules) -> DataFrame:
    """Each point with a latitude and its first-priority band (null when none holds it)."""
    return points.where(F.col("lat").isNotNull()).select("activity_id", "seq", "lat", rules.band(F.col("lat")).alias("band"))


def assign_place(points: DataFrame, rules: BandRules, seed: int = PLACE_SEED) -> DataFrame:
    """Name each point with a seeded pick among its band's candidates (defaults without a band)."""
    return points.select(
        "*",
        rules.band(F.col("lat")).alias("band"),
        rules.town(F.col("activity_id"), F.col("seq"), F.col("lat"), seed).alias("town"),
    )


def places_in_visit_order(assigned: DataFrame, keys: Sequence[str] = ("activity_id",)) -> DataFrame:
    """Per route, the distinct towns in order of first visit: A, B, A, C gives A, B, C.

    Columns: keys, stop_no (from 1), town, first_seq.  Null and empty towns
    are dropped; names compare exactly.
    """
    firsts = (
        assigned.where(F.col("town").isNotNull() & (F.col("town") != ""))
        .groupBy(*keys, "town")
        .agg(F.min("seq").alias("first_seq"))
    )
    w = Window.partitionBy(*keys).orderBy("first_seq")
    return firsts.select(*keys, F.row_number().over(w).alias("stop_no"), "town", "first_seq")


def first_k_places(visits: DataFrame, k: int = 10) -> DataFrame:
    """Cap each route at its first ``k`` places, counted after repeats are removed."""
    return visits.where(F.col("stop_no") <= k)


def banded_route(
    activity_id: Column, rules: BandRules, k: int | None = 10, kept: Column | None = None, seed: int = PLACE_SEED
) -> tuple[Column, Column]:
    """Route of one stream, computed on the track row itself with array functions.

    Returns ``(kept_points, towns)``: the number of thinned in-box points and
    the first ``k`` distinct towns in first-visit order.  Equivalent to
    exploding, thinning, boxing, naming and de-duplicating the points, but
    with no shuffle.  ``kept`` holds the points when they were thinned before;
    else they are taken from the stream.
    """
    kept = thinned(box=REGION_BOX)["kept"] if kept is None else kept
    towns = F.transform(kept, lambda p: rules.town(activity_id, p["seq"], p["lat"], seed))
    distinct = F.array_distinct(F.filter(towns, lambda t: t.isNotNull() & (t != "")))
    return F.array_size(kept), (distinct if k is None else F.slice(distinct, 1, k))


def cell_size_deg(radius_m: float) -> float:
    """Grid cell size: at least the radius in degrees of latitude, dividing 360 evenly."""
    reach_deg = math.degrees(radius_m / EARTH_RADIUS_M)
    return 360.0 / max(1, math.floor(360.0 / reach_deg))


def reach_cells(lat: Column, lng: Column, radius_m: float, cell_deg: float) -> tuple[Column, Column]:
    """Rows and columns of the grid cells from which a point is within ``radius_m``, as two arrays.

    Latitude reach is ``radius / R`` radians; longitude reach widens with
    latitude as ``asin(sin(radius / R) / cos(lat))`` and covers the whole
    circle near the poles.  Longitude cells wrap at +-180 degrees.
    """
    n_lng = round(360.0 / cell_deg)
    ang = radius_m / EARTH_RADIUS_M
    margin = 1e-9
    dlat = math.degrees(ang) + margin
    coslat = F.cos(F.radians(lat))
    dlng = F.when(
        coslat > F.lit(math.sin(ang)), F.degrees(F.asin(F.lit(math.sin(ang)) / coslat)) + F.lit(margin)
    ).otherwise(F.lit(180.0))
    lat0, lat1 = F.floor((lat - dlat + 90.0) / cell_deg), F.floor((lat + dlat + 90.0) / cell_deg)
    lng0, lng1 = F.floor((lng - dlng + 180.0) / cell_deg), F.floor((lng + dlng + 180.0) / cell_deg)
    columns = F.when(lng1 - lng0 + 1 >= n_lng, F.sequence(F.lit(0).cast("long"), F.lit(n_lng - 1).cast("long"))).otherwise(
        F.transform(F.sequence(lng0, lng1), lambda j: F.pmod(j, F.lit(n_lng).cast("long")))
    )
    return F.sequence(lat0, lat1), F.array_distinct(columns)


def cell_of(lat: Column, lng: Column, cell_deg: float) -> tuple[Column, Column]:
    """Row and column of the grid cell of a point."""
    n_lng = round(360.0 / cell_deg)
    return F.floor((lat + 90.0) / cell_deg), F.pmod(F.floor((lng + 180.0) / cell_deg), F.lit(n_lng).cast("long"))


def gazetteer_cells(gazetteer: DataFrame, radius_m: float, cell_deg: float) -> DataFrame:
    """Copy each place to every grid cell from which a point could reach it within ``radius_m``."""
    rows, columns = reach_cells(F.col("lat"), F.col("lng"), radius_m, cell_deg)
    return gazetteer.select(
        "place_id",
        "town",
        "country",
        F.col("lat").alias("p_lat"),
        F.col("lng").alias("p_lng"),
        F.explode(rows).alias("cell_lat"),
        columns.alias("_columns"),
    ).select("*", F.explode("_columns").alias("cell_lng")).drop("_columns")


def nearest_place(
    points: DataFrame,
    gazetteer: DataFrame,
    radius_m: float = 5000.0,
    keys: Sequence[str] = ("activity_id", "seq"),
) -> DataFrame:
    """Reverse-geocode points to the nearest gazetteer place within ``radius_m``.

    An equi-join on grid cell replaces a nested-loop distance join: places
    are copied to the cells in their reach and gathered into one array per
    cell, so each point meets one row and looks its place up there.
    Distances are rounded to whole metres, so a place up to half a metre
    beyond the radius counts; ties go to the smaller ``place_id``.  Points
    with no place in reach give no row.
    """
    cell_deg = cell_size_deg(radius_m)
    row, column = cell_of(F.col("lat"), F.col("lng"), cell_deg)
    pts = points.where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        *keys,
        "lat",
        "lng",
        row.alias("cell_lat"),
        column.alias("cell_lng"),
    )
    cells = (
        gazetteer_cells(gazetteer, radius_m + 0.5, cell_deg)
        .groupBy("cell_lat", "cell_lng")
        .agg(F.collect_list(F.struct("place_id", "town", "country", "p_lat", "p_lng")).alias("places"))
    )

    def measured(p: Column) -> Column:
        metres = F.round(haversine_m(F.col("lat"), F.col("lng"), p["p_lat"], p["p_lng"])).cast("long")
        return F.struct(metres.alias("distance_m"), p["place_id"].alias("place_id"), p["town"].alias("town"), p["country"].alias("country"))

    best = pts.join(cells, ["cell_lat", "cell_lng"]).select(*keys, F.array_min(F.transform("places", measured)).alias("_b"))
    return best.where(F.col("_b.distance_m") <= F.lit(radius_m)).select(
        *keys, "_b.place_id", "_b.town", "_b.country", "_b.distance_m"
    )


def nearest_route(named_points: DataFrame, keys: Sequence[str], k: int | None = 10, trim_names: bool = True) -> DataFrame:
    """Per route, the towns of named points in first-visit order, repeats dropped, first ``k``.

    Points of one route are gathered into one array sorted by ``seq``; a
    route holds at most one stream's thinned points.
    """
    town = strip_ws(F.col("town")) if trim_names else F.col("town")
    grouped = named_points.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("seq", town.alias("town")))).alias("_p"))
    towns = F.array_distinct(F.filter(F.transform("_p", lambda p: p["town"]), lambda t: t.isNotNull() & (t != "")))
    return grouped.select(*keys, (towns if k is None else F.slice(towns, 1, k)).alias("towns"))


def visit_order_stops(named: str) -> Column:
    """From the column ``named``, an array of ``struct(seq, town)`` in seq order, the distinct towns with their first seq.

    Returns an array of ``struct(stop_no, town, first_seq)``; null and empty
    towns are dropped and names compare exactly.  Towns must be a column by
    now, so that each point is named once and not once per distinct town.
    """
    known = F.filter(named, lambda p: p["town"].isNotNull() & (p["town"] != ""))
    names = F.transform(known, lambda p: p["town"])
    return F.transform(
        F.array_distinct(names),
        lambda t, i: F.struct(
            (i + 1).alias("stop_no"), t.alias("town"), F.get(known, F.array_position(names, t).cast("int") - 1)["seq"].alias("first_seq")
        ),
    )


def named_points(activity_id: Column, rules: BandRules, seed: int = PLACE_SEED) -> Column:
    """The column ``kept`` of a thinned track with the town of each point: an array of ``struct(seq, town)``."""
    return F.transform("kept", lambda p: F.struct(p["seq"].alias("seq"), rules.town(activity_id, p["seq"], p["lat"], seed).alias("town")))


def transitions(stops: Column) -> Column:
    """Consecutive pairs of an ordered town array as ``struct(from_town, to_town)``."""
    n = F.array_size(stops)
    return F.zip_with(
        F.slice(stops, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(stops, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.struct(a.alias("from_town"), b.alias("to_town")),
    )


def place_transitions(routes: DataFrame) -> DataFrame:
    """How often riders go directly from one town to the next.

    ``routes`` has activity_id, athlete_id and ``towns`` (distinct, in visit
    order), so a transition occurs at most once per ride and ``rides`` is a
    plain count; ``athletes`` counts distinct riders.  Partial aggregation
    runs before the shuffle by town pair.
    """
    pairs = routes.select("activity_id", "athlete_id", F.explode(transitions(F.col("towns"))).alias("_t"))
    return pairs.groupBy(F.col("_t.from_town").alias("from_town"), F.col("_t.to_town").alias("to_town")).agg(
        F.count("*").alias("rides"), F.count_distinct("athlete_id").alias("athletes")
    )


def place_popularity(matched: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Rides, distinct athletes and matched points per gazetteer place.

    ``matched`` holds one row per matched point with activity_id,
    athlete_id and place_id.  Points are first combined per (place, ride)
    so the distinct counts work on ride rows, not point rows.
    """
    per_ride = matched.groupBy("place_id", "activity_id", "athlete_id").agg(F.count("*").alias("_pts"))
    per_place = per_ride.groupBy("place_id").agg(
        F.count("*").alias("rides"), F.count_distinct("athlete_id").alias("athletes"), F.sum("_pts").alias("points")
    )
    return per_place.join(gazetteer.select("place_id", "town"), "place_id").select(
        "place_id", "town", "rides", "athletes", "points"
    )


def place_popularity_approx(matched: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Exact rides and sketched distinct athletes per place.

    Distinct athletes come from an HLL sketch (about 1.6% standard error at
    ``lg_config_k=12``), which stores small sets exactly, so counts below a
    few hundred are exact.  Sketches merge, so dashboards can roll them up.
    """
    per_ride = matched.groupBy("place_id", "activity_id", "athlete_id").agg(F.count("*").alias("_pts"))
    return per_ride.groupBy("place_id").agg(
        F.count("*").alias("rides"),
        F.hll_sketch_estimate(F.hll_sketch_agg("athlete_id", lg_config_k)).alias("athletes_approx"),
    )


def place_first_visits(matched: DataFrame, rides: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per athlete and place: the first ride (by start, then id) that passed it, and how many rides did.

    ``matched`` holds matched points (activity_id, athlete_id, place_id);
    they are first reduced to one row per (ride, place), then joined to the
    rides' start times and aggregated per (athlete, place) with partial
    aggregation, so a prolific athlete is spread over many groups.
    """
    per_ride = matched.select("activity_id", "athlete_id", "place_id").distinct()
    dated = per_ride.join(rides.select("activity_id", "start_date"), "activity_id")
    firsts = dated.groupBy("athlete_id", "place_id").agg(
        F.min_by(F.struct("activity_id", "start_date"), F.struct("start_date", "activity_id")).alias("_f"),
        F.count("*").alias("rides"),
    )
    return firsts.join(gazetteer.select("place_id", "town"), "place_id").select(
        "athlete_id",
        "place_id",
        "town",
        F.col("_f.activity_id").alias("first_activity_id"),
        F.col("_f.start_date").alias("first_start_date"),
        "rides",
    )


def route_novelty(matched: DataFrame, rides: DataFrame) -> DataFrame:
    """Per ride: distinct places passed, how many the athlete passed there for the first time, and the share.

    A place is new on a ride when that ride is the athlete's first (by
    start, then id) to pass it.  One pass: matched points become one row per
    (ride, place), a window over (athlete, place) marks each athlete's first
    ride, and an aggregation per ride counts.  The window is keyed by place
    as well as athlete, so a prolific athlete is spread over many tasks.
    """
    per_ride = matched.select("activity_id", "athlete_id", "place_id").distinct()
    dated = per_ride.join(rides.select("activity_id", "start_date"), "activity_id")
    first = Window.partitionBy("athlete_id", "place_id").orderBy("start_date", "activity_id")
    flagged = dated.withColumn("_new", F.row_number().over(first) == 1)
    return (
        flagged.groupBy("activity_id", "athlete_id")
        .agg(F.count("*").alias("places"), F.count_if("_new").alias("new_places"))
        .withColumn("new_share", F.col("new_places") / F.col("places"))
    )


def ride_stops(matched: DataFrame) -> DataFrame:
    """Each ride's distinct places, numbered from 1 by the first point that matched them.

    ``matched`` holds activity_id, seq, place_id, town, country and any columns
    that a ride has one value of, which are kept.
    """
    others = [c for c in matched.columns if c not in ("seq", "distance_m")]
    firsts = matched.groupBy(*others).agg(F.min("seq").alias("_seq"))
    order = Window.partitionBy("activity_id").orderBy("_seq")
    return firsts.withColumn("stop_no", F.row_number().over(order)).drop("_seq")

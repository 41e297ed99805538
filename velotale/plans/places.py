"""Place jobs: band lookup, nearest gazetteer place, visit order, transitions and place graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.operators import graphs as G
from velotale.operators import names as N
from velotale.operators import places as P
from velotale.functions.geo import REGION_BOX
from velotale.functions.text import strip_ws
from velotale.operators.enrich import materialize
from velotale.operators.itineraries import suggest_places
from velotale.operators.sequences import frequent_sequences, named_sequences
from velotale.operators.stories import place_guides
from velotale.operators.tracks import PAIRS, adaptive_stride_keep, thinned, thinned_points, track_points
from velotale.operators.tracks import sample_adaptive_stride as adaptive
from velotale.plans.landed import Landed, cols
from velotale.session import run_dir

RADIUS_M = 5000.0


def match_lat_band(spark: SparkSession, base: str) -> DataFrame:
    """Each point's first-priority latitude band."""
    t = Landed(spark, base)
    return P.match_lat_band(t.points(), t.band_rules())


def assign_place(spark: SparkSession, base: str) -> DataFrame:
    """In-box points named with a seeded pick among their band's towns."""
    t = Landed(spark, base)
    return cols(P.assign_place(t.points_in(REGION_BOX), t.band_rules()), "activity_id, seq, band, town")


def _visits(t: Landed, tracks: DataFrame) -> DataFrame:
    """Visit-order stops of each thinned stream, computed per track row (no shuffle)."""
    named = tracks.select("activity_id", "athlete_id", P.named_points(F.col("activity_id"), t.band_rules()).alias("named"))
    return named.select("activity_id", "athlete_id", F.explode(P.visit_order_stops("named")).alias("_s")).select(
        "activity_id", "athlete_id", "_s.stop_no", "_s.town", "_s.first_seq"
    )


def places_in_visit_order(spark: SparkSession, base: str) -> DataFrame:
    """Per stream, the distinct band-assigned towns in order of first visit."""
    t = Landed(spark, base)
    return cols(_visits(t, t.latest_tracks(**thinned(box=REGION_BOX))), "activity_id, stop_no, town, first_seq")


def first_k_places(spark: SparkSession, base: str) -> DataFrame:
    """The first ten visit-order towns of each stream."""
    t = Landed(spark, base)
    return cols(P.first_k_places(_visits(t, t.latest_tracks(**thinned(box=REGION_BOX))), 10), "activity_id, stop_no, town")


def nearest_place(spark: SparkSession, base: str) -> DataFrame:
    """Each point's nearest gazetteer place within 5 km."""
    t = Landed(spark, base)
    return P.nearest_place(t.points(), t.gazetteer(), RADIUS_M)


def _ride_routes(t: Landed) -> DataFrame:
    """Every ride with a non-empty stream and its band-assigned towns (all, in visit order)."""
    trk = t.ride_tracks(**thinned(box=REGION_BOX)).where("n_points > 0")
    _, towns = P.banded_route(F.col("activity_id"), t.band_rules(), None, F.col("kept"))
    return trk.select("activity_id", "athlete_id", "n_points", towns.alias("towns"))


def all_rides_routes(spark: SparkSession, base: str) -> DataFrame:
    """The first ten band-assigned places of every ride with a GPS stream."""
    r = _ride_routes(Landed(spark, base)).withColumn("towns", F.slice("towns", 1, 10))
    return r.select(
        "activity_id",
        "athlete_id",
        "n_points",
        F.array_size("towns").alias("location_count"),
        F.array_join("towns", ", ").alias("route"),
    )


def repeated_routes(spark: SparkSession, base: str) -> DataFrame:
    """Routes an athlete rode more than once (same places, same order)."""
    r = all_rides_routes(spark, base).where(F.col("route") != "")
    return (
        r.groupBy("athlete_id", "route")
        .agg(F.count("*").alias("rides"), F.min("activity_id").alias("first_ride"), F.max("activity_id").alias("last_ride"))
        .where(F.col("rides") >= 2)
    )


def place_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Direct moves from one place to the next over all ride routes."""
    return P.place_transitions(_ride_routes(Landed(spark, base)))


def _place_graph(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    routes = _ride_routes(Landed(spark, base))
    nodes = routes.select(F.explode("towns").alias("town")).distinct()
    return nodes, P.place_transitions(routes)


def place_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of places linked by rides."""
    nodes, edges = _place_graph(spark, base)
    return G.connected_components(nodes, edges)


def place_rank(spark: SparkSession, base: str) -> DataFrame:
    """Importance of each place by a damped random walk over ride transitions."""
    nodes, edges = _place_graph(spark, base)
    return G.place_rank(nodes, edges.withColumnRenamed("rides", "weight"))


def _matched_ride_points(t: Landed) -> DataFrame:
    """Fixed-stride points of every ride matched to their nearest place."""
    pts = thinned_points(t.ride_tracks(**thinned()))
    near = P.nearest_place(pts, t.gazetteer(), RADIUS_M, keys=("activity_id", "athlete_id", "seq"))
    return near.select("activity_id", "athlete_id", "place_id")


def place_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Rides, athletes and points per gazetteer place reached by ride tracks."""
    t = Landed(spark, base)
    return P.place_popularity(_matched_ride_points(t), t.gazetteer())


def place_popularity_approx(spark: SparkSession, base: str) -> DataFrame:
    """Exact rides and sketched distinct athletes per place."""
    return P.place_popularity_approx(_matched_ride_points(Landed(spark, base)))


def place_first_visits(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete and gazetteer place: the first ride passing it and the number of rides that did."""
    t = Landed(spark, base)
    return P.place_first_visits(_matched_ride_points(t), t.rides(), t.gazetteer())


def route_novelty(spark: SparkSession, base: str) -> DataFrame:
    """Per ride: places passed, places new to the athlete and their share, for exploration reports."""
    t = Landed(spark, base)
    return P.route_novelty(_matched_ride_points(t), t.rides())


def ride_nearest_route(t: Landed, pts: DataFrame, keys: tuple[str, ...], trim_names: bool, k: int = 10) -> DataFrame:
    """Nearest-place towns of the points ``pts`` per stream, first-visit order, first ``k``."""
    extra = [c for c in keys if c not in ("activity_id",)]
    pts = pts.select("activity_id", *extra, "seq", "lat", "lng")
    near = P.nearest_place(pts, t.gazetteer(), RADIUS_M, keys=(*keys, "seq"))
    return P.nearest_route(near, list(keys), k, trim_names)


def route_record(spark: SparkSession, base: str) -> DataFrame:
    """Per ride with a stream: full track, nearest-place route and the point count before thinning."""
    t = Landed(spark, base)
    trk = t.ride_tracks().where(F.col("latlng").isNotNull())
    routes = ride_nearest_route(t, adaptive(track_points(trk)), ("activity_id",), trim_names=False)
    coords = F.transform(F.col(PAIRS), lambda p: F.struct(F.get(p, 0).alias("lat"), F.get(p, 1).alias("lng")))
    return (
        trk.select("activity_id", coords.alias("coordinates"), F.array_size(F.col(PAIRS)).alias("total_points"))
        .join(routes, "activity_id", "left")
        .select(
            "activity_id",
            "coordinates",
            F.coalesce("towns", F.array().cast("array<string>")).alias("locations"),
            "total_points",
        )
    )


def city_gazetteer_match(spark: SparkSession, base: str) -> DataFrame:
    """Requested city names matched to gazetteer towns by normal form."""
    t = Landed(spark, base)
    return N.city_gazetteer_match(t.table("city_requests"), t.gazetteer())


def gazetteer_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Town names denoting several places in one country."""
    return N.gazetteer_duplicates(Landed(spark, base).gazetteer())


def history_requests(spark: SparkSession, base: str) -> DataFrame:
    """The rows place-history batches answer."""
    return cols(N.history_requests(Landed(spark, base).table("city_requests")), "batch_id, pos, request_id, city")


def history_distinct_cities(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cities to send to the model once."""
    return N.history_distinct_cities(N.history_requests(Landed(spark, base).table("city_requests")))


def ride_stops(t: Landed, athlete: bool = False) -> DataFrame:
    """The gazetteer places that every ride passed, in order; with ``athlete``, who rode it too."""
    points = thinned_points(t.ride_tracks(**thinned(adaptive_stride_keep)))
    keys = ("activity_id", "athlete_id", "seq") if athlete else ("activity_id", "seq")
    return P.ride_stops(P.nearest_place(points, t.gazetteer(), RADIUS_M, keys))


def ride_guides(spark: SparkSession, base: str) -> DataFrame:
    """The places every ride passed, in order, each with the newest text written about it."""
    t = Landed(spark, base)
    guided = ride_stops(t).join(place_guides(t.completions()), ["town", "country"], "left")
    return cols(guided, "activity_id, stop_no, place_id, town, country, guide_kind, guide")


def ride_places(t: Landed) -> DataFrame:
    """Every ride with its athlete and ``places``, the ids of the places it passed, in order."""
    stops = ride_stops(t, athlete=True)
    ordered = stops.groupBy("activity_id", "athlete_id").agg(F.array_sort(F.collect_list(F.struct("stop_no", "place_id"))).alias("_s"))
    return ordered.select("activity_id", "athlete_id", F.transform("_s", lambda s: s["place_id"]).alias("places"))


def frequent_place_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Popular tours: sequences of places that three or more rides pass in the same order."""
    t = Landed(spark, base)
    tours = frequent_sequences(ride_places(t), run_dir(spark, "frequent_place_sequences"))
    return named_sequences(tours, t.gazetteer(), strip_ws("town"))


def ride_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest places each athlete never rode to, with a way there along legs that riders rode."""
    t = Landed(spark, base)
    rides = materialize(ride_places(t), f"{run_dir(spark, 'ride_suggestions')}/rides")
    return suggest_places(rides, t.gazetteer())

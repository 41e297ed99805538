"""An athlete's riding summed up by calendar year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotale.functions.text import strip_ws
from velotale.operators.common import utc_wallclock


def yearly_riding(rides: DataFrame, stops: DataFrame, favourites: int = 10) -> DataFrame:
    """Rides, kilometres, places and favourite towns per athlete and year.

    ``rides`` holds current rides; a ride belongs to the year of its local start,
    or of its start in UTC without one.  ``stops`` has activity_id, place_id and
    town, one row per ride and place.  Columns: athlete_id, year, rides, km,
    places, ``new_places`` (passed in no earlier year) and ``highlights``, the towns
    on most of the year's rides, most first and ties to the smaller place id.

    Stops are summed up per athlete, year and place before the shuffle; what is
    then ranked per year is bounded by the number of places.
    """
    started = F.coalesce("start_date_local", utc_wallclock(F.col("start_date")))
    dated = rides.select("activity_id", "athlete_id", "distance", F.year(started).alias("year"))
    totals = dated.groupBy("athlete_id", "year").agg(
        F.count("*").alias("rides"), F.coalesce(F.sum("distance") / 1000, F.lit(0.0)).alias("km")
    )
    visits = (
        stops.select("activity_id", "place_id", strip_ws(F.col("town")).alias("town"))
        .join(dated, "activity_id")
        .groupBy("athlete_id", "year", "place_id", "town")
        .agg(F.count("*").alias("_rides"))
    )
    first_year = F.min("year").over(Window.partitionBy("athlete_id", "place_id"))
    order = F.row_number().over(Window.partitionBy("athlete_id", "year").orderBy(F.desc("_rides"), "place_id"))
    ranked = visits.withColumn("_new", first_year == F.col("year")).withColumn("_n", order)
    top = F.array_sort(F.collect_list(F.when(F.col("_n") <= favourites, F.struct("_n", "town"))))
    places = ranked.groupBy("athlete_id", "year").agg(
        F.count("*").alias("places"),
        F.count_if("_new").alias("new_places"),
        F.array_join(F.transform(top, lambda t: t["town"]), ", ").alias("highlights"),
    )
    return totals.join(places, ["athlete_id", "year"], "left").fillna({"places": 0, "new_places": 0, "highlights": ""})

"""Place-name matching: requested cities against gazetteer towns, and gazetteer duplicates.

Names are compared in a normal form (Unicode NFC, outer white space
removed, case-folded), so case, padding and composed versus decomposed
accents do not matter.  Spark has no Unicode normalization, so the normal
form is a vectorized pandas UDF; the grouping and joins stay in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.functions.text import normal_name, strip_ws


def gazetteer_names(gazetteer: DataFrame) -> DataFrame:
    """Per normal town name: the number of places and the smallest place id."""
    return (
        gazetteer.select(normal_name(F.col("town")).alias("normal_city"), "place_id")
        .groupBy("normal_city")
        .agg(F.count("*").cast("int").alias("matches"), F.min("place_id").alias("place_id"))
    )


def city_gazetteer_match(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Match each requested city (non-null) to gazetteer towns with the same normal form.

    The gazetteer side is aggregated to one row per name before the join, so
    Spark can broadcast it by its measured size.
    """
    names = gazetteer_names(gazetteer).where(F.col("normal_city") != "")
    req = requests.where(F.col("city").isNotNull()).select("request_id", normal_name(F.col("city")).alias("normal_city"))
    return req.join(names, "normal_city", "left").select(
        "request_id", "normal_city", F.coalesce("matches", F.lit(0)).alias("matches"), "place_id"
    )


def gazetteer_duplicates(gazetteer: DataFrame) -> DataFrame:
    """Normal town names that denote several places in one country, with ids and spelling counts."""
    return (
        gazetteer.select("country", normal_name(F.col("town")).alias("normal_town"), "place_id", "town")
        .groupBy("country", "normal_town")
        .agg(
            F.count("*").alias("places"),
            F.array_sort(F.collect_list("place_id")).alias("place_ids"),
            F.count_distinct("town").alias("spellings"),
        )
        .where(F.col("places") >= 2)
    )


def history_requests(requests: DataFrame) -> DataFrame:
    """Rows a place-history batch answers: cities stripped, empty and null ones dropped, repeats kept."""
    city = strip_ws(F.col("city"))
    return requests.select("batch_id", "pos", "request_id", city.alias("city"), "requested_at").where(
        F.col("city").isNotNull() & (F.col("city") != "")
    )


def history_distinct_cities(history: DataFrame) -> DataFrame:
    """Distinct cities to ask for once, with request and batch counts and the first request time."""
    return history.groupBy("city").agg(
        F.count("*").alias("requests"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("requested_at").alias("first_requested_at"),
    )


# Cities asked for when a history batch names none (a batch given as an empty list asks for nothing).
DEFAULT_CITIES: tuple[str, ...] = ("Paris", "London", "New York", "Tokyo", "Sydney", "Berlin", "Rome", "Madrid", "Moscow", "Beijing")


def history_batch(spark: SparkSession, cities: Sequence[str] | None, batch_id: int = 0) -> DataFrame:
    """Request rows (batch_id, pos, request_id, city, requested_at) for one batch given as a list.

    ``None`` selects :data:`DEFAULT_CITIES`; an empty list gives no rows;
    order and repeats are kept.  The rows then go through
    :func:`history_requests` like landed requests.
    """
    names = DEFAULT_CITIES if cities is None else tuple(cities)
    rows = [(batch_id, pos, batch_id * 1_000_000 + pos, city) for pos, city in enumerate(names, start=1)]
    df = spark.createDataFrame(rows, "batch_id long, pos int, request_id long, city string")
    return df.withColumn("requested_at", F.current_timestamp())

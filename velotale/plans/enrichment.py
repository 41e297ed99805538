"""Model-request jobs: story prompts per route and theme, their de-duplication, and enrichment runs.

``render_prompts`` and ``request_dedup`` are pure table jobs.  The
enrichment jobs take a ``client_factory`` (see
:mod:`velotale.operators.enrich`), call the model for each distinct request
once, write the replies to a table under the session's shared folder and
join them back to every row that asked.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.functions.prompts import DEFAULT_MODEL, PROFILES, STORY_THEMES, request_columns, templated_request_columns
from velotale.operators import enrich as E
from velotale.operators.completions import completion_cache
from velotale.operators.names import history_requests as history_rows
from velotale.operators.reviews import yearly_riding
from velotale.operators.routes import distinct_places as distinct_route_places
from velotale.operators.routes import route_places, theme_fanout
from velotale.operators.stories import replies_by_route
from velotale.plans.landed import Landed, cols
from velotale.plans.places import ride_stops
from velotale.plans.routes import REQUESTED_THEMES, latest_routes
from velotale.session import run_dir
from velotale.sources.sinks import read_json, write_json
from velotale.sources.upsert import MergedTable

ClientFactory = Callable[[], E.ModelClient]

# Story text for a route with no places; no model call is made for it.
EMPTY_ROUTE_NOTICE = "No places were found on this route, so there is no story to tell."

PROMPT_COLUMNS = "athlete_id, story_type, template, route_text, model, max_tokens, temperature, n_messages, request_key"


def story_requests(
    spark: SparkSession, base: str, themes: tuple[str, ...] = REQUESTED_THEMES, model: str = DEFAULT_MODEL, fallback: bool = True
) -> DataFrame:
    """Every (athlete route, theme) with its request, messages included; empty routes have a null key."""
    routes = latest_routes(spark, base, fallback)
    fan = theme_fanout(routes, themes)
    route_text = F.when(F.col("route") != "", F.col("route"))
    joined = fan.join(routes.select("athlete_id", "data_source", route_text.alias("route_text")), "athlete_id")
    return joined.select(
        "athlete_id",
        "story_type",
        "template",
        "data_source",
        "route_text",
        *templated_request_columns(F.col("template"), {"route": F.col("route_text")}, model),
    )


def render_prompts(spark: SparkSession, base: str) -> DataFrame:
    """One model request per athlete route and theme (routes without places give none)."""
    return cols(story_requests(spark, base).where(F.col("request_key").isNotNull()), PROMPT_COLUMNS)


def request_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The distinct (template, route) story requests, with how many athletes and themes share each."""
    return (
        render_prompts(spark, base)
        .groupBy("template", "route_text")
        .agg(F.count_distinct("athlete_id").alias("athletes"), F.count_distinct("story_type").alias("story_types"))
    )


def _replies(
    spark: SparkSession, job: str, requests: DataFrame, client_factory: ClientFactory, cache: DataFrame | None, **options: Any
) -> DataFrame:
    """Call results for the distinct requests, written once under the shared folder and read back."""
    calls = E.complete_with_cache(requests, cache, client_factory, **options)
    return E.materialize(calls, f"{run_dir(spark, job)}/replies")


def complete_story_requests(
    spark: SparkSession, base: str, client_factory: ClientFactory, use_log_cache: bool = True, **options: Any
) -> DataFrame:
    """Reply per distinct story request; requests already answered in the call log are not sent again."""
    t = Landed(spark, base)
    requests = story_requests(spark, base)
    cache = completion_cache(t.completions()) if use_log_cache else None
    replies = _replies(spark, "complete_prompts", requests, client_factory, cache, **options)
    return replies.select("request_key", "model_used", "text", "error", "attempts", "generated_at")


def route_stories(spark: SparkSession, base: str, client_factory: ClientFactory, **options: Any) -> DataFrame:
    """One story per athlete route and theme; a route without places gets a fixed notice and no call."""
    requests = story_requests(spark, base)
    replies = _replies(spark, "route_stories", requests, client_factory, None, **options)
    joined = requests.join(replies, "request_key", "left")
    empty = F.col("request_key").isNull()
    return joined.select(
        "athlete_id",
        "story_type",
        "data_source",
        "route_text",
        F.when(empty, F.lit(EMPTY_ROUTE_NOTICE)).otherwise(F.col("text")).alias("story"),
        F.when(empty, F.lit(None).cast("string")).otherwise(F.col("error")).alias("error"),
        F.when(~empty, F.col("model_used")).alias("model_used"),
        F.when(~empty, F.col("generated_at")).alias("generated_at"),
        "request_key",
    )


STORY_RECORD_SCHEMA = "athlete_id long, story string, generated_at string, model_used string, error string, story_type string"


def latest_ride_stories(
    spark: SparkSession, base: str, client_factory: ClientFactory, out: str | None = None, **options: Any
) -> DataFrame:
    """Three themed story records per athlete about their latest-ride route, written as JSON Lines.

    Records (athlete_id, story, story_type, generated_at as ISO text,
    model_used, error) go to one folder per theme under ``out``; the
    records are returned as read back from the root folder.
    """
    out = out or f"{run_dir(spark, 'latest_ride_stories')}/stories"
    routes = latest_routes(spark, base)
    fan = theme_fanout(routes, STORY_THEMES).join(
        routes.select("athlete_id", F.when(F.col("route") != "", F.col("route")).alias("route_text")), "athlete_id"
    )
    requests = fan.select(
        "athlete_id", "story_type", *templated_request_columns(F.col("template"), {"route": F.col("route_text")})
    )
    replies = _replies(spark, "latest_ride_stories", requests, client_factory, None, **options)
    records = requests.join(replies, "request_key", "left").select(
        "athlete_id",
        F.coalesce(F.col("text"), F.lit(EMPTY_ROUTE_NOTICE)).alias("story"),
        "story_type",
        F.date_format("generated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("generated_at"),
        "model_used",
        "error",
    )
    write_json(records, out, partition_by=("story_type",))
    return cols(read_json(spark, out, STORY_RECORD_SCHEMA), "athlete_id, story_type, story, generated_at, model_used, error")


def reply_store(path: str) -> MergedTable:
    """The lasting table of paid story replies at ``path``: one per theme and route, usable ones before failures."""
    return MergedTable(path, keys=("story_type", "route"), order=("usable", "generated_at"))


def answer_routes(
    spark: SparkSession, wanted: DataFrame, logged: DataFrame, store: MergedTable, client_factory: ClientFactory, **options: Any
) -> DataFrame:
    """A story for every distinct ``story_type`` and ``route`` of ``wanted``.

    A story of the call log (``logged``) comes first, then one that an earlier
    run left in ``store``; the model is asked for the rest, once each.  What it
    answers is written to the store by the very write that makes the calls, so
    no paid reply is lost, whatever fails later.  Failed and empty replies are
    asked for again by the next run.

    Columns: story_type, route, source ('stored' or 'new'), call_id, story, error.
    """
    pairs = wanted.select("story_type", "route").distinct()
    found = pairs.join(logged, ["story_type", "route"], "left")
    known = found.where(F.col("story").isNotNull()).withColumn("error", F.lit(None).cast("string"))
    missing = found.where(F.col("story").isNull()).select("story_type", "route")
    if store.exists(spark):
        kept = store.read(spark).where("usable").select("story_type", "route", "story", "error")
        known = known.unionByName(missing.join(kept, ["story_type", "route"]), allowMissingColumns=True)
        missing = missing.join(kept, ["story_type", "route"], "left_anti")
    requests = missing.select("*", *templated_request_columns(F.col("story_type"), {"route": F.when(F.col("route") != "", F.col("route"))}))
    # The request key alone would lose the theme and route, so the calls are joined to them before they are written.
    asked = requests.select("request_key", "story_type", "route")
    answers = asked.join(E.complete_requests(requests, client_factory, **options), "request_key").select(
        "story_type",
        "route",
        F.col("text").alias("story"),
        "error",
        "model_used",
        "generated_at",
        (F.col("error").isNull() & ~F.col("text").isin("", E.NO_CONTENT)).alias("usable"),
    )
    run = uuid.uuid4().hex
    store.merge(answers, run)
    new = store.read_batch(spark, run).select("story_type", "route", "story", "error", F.lit("new").alias("source"))
    return known.withColumn("source", F.lit("stored")).unionByName(new, allowMissingColumns=True)


def refresh_stories(spark: SparkSession, base: str, client_factory: ClientFactory, store: str, **options: Any) -> DataFrame:
    """The three themed stories of every athlete for their present route; only missing ones are paid for.

    ``store`` is the folder of the lasting reply table (see :func:`reply_store`),
    which this run reads and extends.  Athletes with the same route share their
    stories.  A route without places gets a fixed notice and no call.
    """
    t = Landed(spark, base)
    routes = latest_routes(spark, base).select("athlete_id", "route")
    wanted = routes.select("athlete_id", F.explode(F.array(*[F.lit(theme) for theme in STORY_THEMES])).alias("story_type"), "route")
    logged = replies_by_route(t.completions(), t.table("completion_requests"))
    answers = answer_routes(spark, wanted, logged, reply_store(store), client_factory, **options)
    # Read back from a table, the answers leave Spark free to split the join at the default route, which many athletes share.
    answers = E.materialize(answers, f"{run_dir(spark, 'refresh_stories')}/answers")
    joined = wanted.join(answers, ["story_type", "route"], "left")
    return joined.select(
        "athlete_id",
        "story_type",
        "route",
        F.coalesce("source", F.lit("new")).alias("source"),
        "call_id",
        F.when(F.col("route") == "", F.lit(EMPTY_ROUTE_NOTICE)).otherwise(F.col("story")).alias("story"),
        "error",
    )


def place_histories(
    spark: SparkSession,
    base: str,
    client_factory: ClientFactory,
    requests: DataFrame | None = None,
    out: str | None = None,
    **options: Any,
) -> DataFrame:
    """One history per requested city, batch order and repeats kept, each distinct city asked once.

    ``requests`` defaults to the landed ``city_requests`` table; pass
    :func:`velotale.operators.names.history_batch` rows for a batch given as
    a list.  Failures carry ``Error: <code>`` as history, the code in
    ``error`` and no time.  With ``out`` the records (batch_id, pos, city,
    history, generated_at as ISO text, error) are also written there as
    UTF-8 JSON Lines, absent keys left out.
    """
    rows = history_rows(Landed(spark, base).table("city_requests") if requests is None else requests)
    profile = PROFILES["place_history"]
    cities = rows.select("city").distinct().select("city", *request_columns(profile, {"city": F.col("city")}))
    replies = _replies(spark, "place_histories", cities, client_factory, None, **options)
    per_city = cities.select("city", "request_key").join(replies, "request_key")
    result = rows.join(per_city, "city", "left").select(
        "batch_id",
        "pos",
        "request_id",
        "city",
        F.col("text").alias("history"),
        "generated_at",
        "error",
    )
    if out:
        write_json(
            result.select(
                "batch_id",
                "pos",
                "city",
                "history",
                F.date_format("generated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("generated_at"),
                "error",
            ),
            out,
        )
    return result


def place_descriptions(
    spark: SparkSession, base: str, client_factory: ClientFactory, out: str | None = None, **options: Any
) -> DataFrame:
    """One description per distinct (country, town) over all athletes' routes.

    With ``out`` the records (country, towns, ai_description, generated_at
    as ISO text, error) are also written there as UTF-8 JSON Lines, absent
    keys left out.
    """
    routes = latest_routes(spark, base)
    places = distinct_route_places(route_places(routes)).select("country", "town")
    profile = PROFILES["place_description"]
    requests = places.select("country", "town", *request_columns(profile, {"town": F.col("town"), "country": F.col("country")}))
    replies = _replies(spark, "place_descriptions", requests, client_factory, None, **options)
    result = requests.select("country", "town", "request_key").join(replies, "request_key", "left").select(
        "country", "town", F.col("text").alias("ai_description"), "generated_at", "error"
    )
    if out:
        write_json(
            result.select(
                "country",
                F.col("town").alias("towns"),
                "ai_description",
                F.date_format("generated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("generated_at"),
                "error",
            ),
            out,
        )
    return result


def place_summaries(spark: SparkSession, base: str, client_factory: ClientFactory, **options: Any) -> DataFrame:
    """A short history for cyclists of each distinct town on any athlete's route."""
    routes = latest_routes(spark, base)
    towns = route_places(routes).select("town").distinct()
    profile = PROFILES["place_summary"]
    requests = towns.select("town", *request_columns(profile, {"city": F.col("town")}))
    replies = _replies(spark, "place_summaries", requests, client_factory, None, **options)
    return requests.select("town", "request_key").join(replies, "request_key", "left").select(
        "town", F.col("text").alias("summary"), "generated_at", "error"
    )



def year_in_review(spark: SparkSession, base: str, client_factory: ClientFactory, **options: Any) -> DataFrame:
    """Each athlete's cycling year with a story about its favourite towns.

    Years with the same towns share one model call; a year without places has
    neither call nor story.
    """
    t = Landed(spark, base)
    years = yearly_riding(t.rides(), ride_stops(t))
    towns = F.when(F.col("highlights") != "", F.col("highlights"))
    asked = years.select("*", *request_columns(PROFILES["modern"], {"route": towns}))
    # Written once: the calls and the rows that they answer both read it.
    asked = E.materialize(asked, f"{run_dir(spark, 'year_in_review')}/years")
    replies = _replies(spark, "year_in_review", asked, client_factory, None, **options)
    told = asked.join(replies.select("request_key", F.col("text").alias("story"), "error"), "request_key", "left")
    return cols(told, "athlete_id, year, rides, km, places, new_places, highlights, story, error")

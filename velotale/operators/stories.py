"""Stored stories and place texts from the model call log, and their JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotale.functions.text import strip_ws
from velotale.operators.common import iso_utc
from velotale.operators.completions import distinct_calls, usable_reply

# Themes that have their own story template.
STORY_THEMES: tuple[str, ...] = ("golden_age", "modern", "war_liberation")

# History text given to a successful call that returned nothing.
NO_CONTENT = "No content generated"


def newest_stories(completions: DataFrame) -> DataFrame:
    """The newest usable story per (athlete, theme) as a story record.

    Columns: athlete_id, story_type, story, generated_at (ISO text),
    model_used.  Ties on time go to the larger call id.
    """
    stories = completions.where(
        (F.col("kind") == "route_story") & F.col("athlete_id").isNotNull() & F.col("theme").isNotNull() & usable_reply()
    )
    newest = stories.groupBy("athlete_id", "theme").agg(
        F.max_by(F.struct("content", "requested_at", "model"), F.struct("requested_at", "call_id")).alias("_s")
    )
    return newest.select(
        "athlete_id",
        F.col("theme").alias("story_type"),
        strip_ws(F.col("_s.content")).alias("story"),
        iso_utc(F.col("_s.requested_at")).alias("generated_at"),
        F.col("_s.model").alias("model_used"),
    )


def stale_stories(completions: DataFrame, requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Athletes whose newest stored story was written for another route than their present one.

    ``requests`` holds the route that each call asked about, ``routes`` the
    present route per athlete.  A story whose route was not logged is stale.
    """
    stories = completions.where((F.col("kind") == "route_story") & F.col("theme").isNotNull() & usable_reply())
    newest = stories.groupBy("athlete_id").agg(F.max(F.struct("requested_at", "call_id"))["call_id"].alias("call_id"))
    asked = newest.join(requests.select("call_id", F.col("route").alias("story_route")), "call_id", "left")
    both = asked.join(routes.select("athlete_id", F.col("route").alias("current_route")), "athlete_id")
    return both.where(~F.col("story_route").eqNullSafe(F.col("current_route"))).select(
        "athlete_id", "call_id", "story_route", "current_route"
    )


def replies_by_route(completions: DataFrame, requests: DataFrame) -> DataFrame:
    """The newest usable story of the call log for each theme and route, whichever athlete it was written for.

    Columns: story_type, route, call_id, story.  ``requests`` holds the route
    that each call asked about; calls whose route was not logged are left out.
    """
    stories = completions.where((F.col("kind") == "route_story") & F.col("theme").isNotNull() & usable_reply())
    asked = stories.join(requests.where(F.col("route").isNotNull()).select("call_id", "route"), "call_id")
    newest = asked.groupBy(F.col("theme").alias("story_type"), "route").agg(
        F.max_by(F.struct("call_id", "content"), F.struct("requested_at", "call_id")).alias("_s")
    )
    return newest.select("story_type", "route", "_s.call_id", strip_ws(F.col("_s.content")).alias("story"))


def place_guides(completions: DataFrame) -> DataFrame:
    """The newest usable text about each town and country, with its kind."""
    texts = completions.where(F.col("kind").isin("place_history", "place_description", "place_summary") & usable_reply())
    newest = texts.groupBy("town", "country").agg(
        F.max_by(F.struct("kind", "content"), F.struct("requested_at", "call_id")).alias("_t")
    )
    return newest.select("town", "country", F.col("_t.kind").alias("guide_kind"), strip_ws(F.col("_t.content")).alias("guide"))


def story_coverage(athletes: DataFrame, stories: DataFrame, themes: tuple[str, ...] = STORY_THEMES) -> DataFrame:
    """Per athlete, how many of ``themes`` have a stored story, and whether all do."""
    stored = (
        stories.where(F.col("story_type").isin(list(themes)))
        .groupBy("athlete_id")
        .agg(F.count_distinct("story_type").cast("int").alias("themes_stored"))
    )
    return athletes.select("athlete_id").join(stored, "athlete_id", "left").select(
        "athlete_id",
        F.coalesce("themes_stored", F.lit(0)).alias("themes_stored"),
        (F.coalesce("themes_stored", F.lit(0)) == len(themes)).alias("complete"),
    )


def place_history_records(completions: DataFrame) -> DataFrame:
    """One history record per place-history request, from its last attempt.

    The last attempt is the largest ``attempt``, ties to the later call.
    A success gives the stripped text (``No content generated`` for null or
    empty content) and its time; a failure gives ``Error: <status>`` and
    the status as ``error``, with no time.
    """
    calls = distinct_calls(completions.where(F.col("kind") == "place_history"))
    last = calls.groupBy("request_key").agg(
        F.max_by(
            F.struct("town", "status", "content", "requested_at"), F.struct("attempt", "requested_at", "call_id")
        ).alias("_l")
    )
    ok = F.col("_l.status") == "ok"
    content = F.col("_l.content")
    history = F.when(
        ok, F.when(content.isNull() | (content == ""), F.lit(NO_CONTENT)).otherwise(strip_ws(content))
    ).otherwise(F.concat(F.lit("Error: "), F.col("_l.status")))
    return last.select(
        "request_key",
        F.col("_l.town").alias("city"),
        history.alias("history"),
        F.when(ok, iso_utc(F.col("_l.requested_at"))).alias("generated_at"),
        F.when(~ok, F.col("_l.status")).alias("error"),
    )


"""Printable labels and text cards: story headings, file names, place cards and wrapped stories."""

from __future__ import annotations

import textwrap
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from velotale.functions.text import strip_ws
from velotale.operators.common import utc_wallclock

# Width of a printed story line.
WRAP_WIDTH = 80

# Data sources a story's route can come from.
DATA_SOURCES: tuple[str, ...] = ("gps", "fallback")


def theme_heading(theme: Column) -> Column:
    """'war_liberation' -> 'War Liberation': underscores to spaces, each word capitalized, rest lower-cased."""
    return F.initcap(F.translate(theme, "_", " "))


def story_file_name(theme: Column, source: Column | None = None) -> Column:
    """'cycling_story_<theme>.json', or with '_<source>' before the extension."""
    if source is None:
        return F.concat(F.lit("cycling_story_"), theme, F.lit(".json"))
    return F.concat(F.lit("cycling_story_"), theme, F.lit("_"), source, F.lit(".json"))


def story_labels(themes: DataFrame, sources: Sequence[str] = DATA_SOURCES) -> DataFrame:
    """Heading, upper-cased heading and file names for every theme and data source.

    ``themes`` has a ``theme`` column; sources are a literal array exploded
    per theme, so no join is planned.
    """
    t = themes.select("theme").where(F.col("theme").isNotNull()).distinct()
    return t.select("theme", F.explode(F.array(*[F.lit(s) for s in sources])).alias("data_source")).select(
        "theme",
        "data_source",
        theme_heading(F.col("theme")).alias("heading"),
        F.upper(theme_heading(F.col("theme"))).alias("heading_upper"),
        F.upper("data_source").alias("source_upper"),
        story_file_name(F.col("theme")).alias("file_name"),
        story_file_name(F.col("theme"), F.col("data_source")).alias("source_file_name"),
    )


def place_card(calls: DataFrame) -> DataFrame:
    """A text card per place-history call: heading, dashed rule, body, time label and place label."""
    ok = F.col("status") == "ok"
    return calls.select(
        "call_id",
        F.upper("town").alias("heading"),
        F.repeat(F.lit("-"), F.length("town") + 4).alias("rule"),
        F.when(ok, strip_ws(F.col("content"))).otherwise(F.concat(F.lit("Error: "), F.col("status"))).alias("body"),
        F.when(ok, F.date_format(utc_wallclock(F.col("requested_at")), "yyyy-MM-dd HH:mm:ss"))
        .otherwise(F.lit("Unknown"))
        .alias("time_label"),
        F.concat(F.col("town"), F.lit(", "), F.col("country")).alias("label"),
    )


def description_card(calls: DataFrame) -> DataFrame:
    """A text card per place-description call: 'TOWN, country' heading, a dashed rule, body and time label.

    The rule is as long as the heading's town and country plus six
    characters; failed calls show ``Error: <status>`` and time ``Unknown``.
    """
    ok = F.col("status") == "ok"
    return calls.select(
        "call_id",
        F.concat(F.upper("town"), F.lit(", "), F.col("country")).alias("heading"),
        F.repeat(F.lit("-"), F.length("town") + F.length("country") + 6).alias("rule"),
        F.when(ok, strip_ws(F.col("content"))).otherwise(F.concat(F.lit("Error: "), F.col("status"))).alias("body"),
        F.when(ok, F.date_format(utc_wallclock(F.col("requested_at")), "yyyy-MM-dd HH:mm:ss"))
        .otherwise(F.lit("Unknown"))
        .alias("time_label"),
    )


def wrap_text(text: str | None, width: int = WRAP_WIDTH) -> str | None:
    """Collapse white space, then fill lines of at most ``width`` characters.

    Lines break at spaces or after a hyphen inside a word; a word longer
    than ``width`` is cut.  Lines carry no trailing space.
    """
    if text is None:
        return None
    words = " ".join(text.split())
    return textwrap.fill(words, width=width, break_long_words=True, break_on_hyphens=True)


def wrapper(width: int = WRAP_WIDTH):
    """A vectorized :func:`wrap_text` at ``width`` columns (Arrow batches, one Python call per batch)."""

    @F.pandas_udf(StringType())
    def wrap(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: wrap_text(t, width), na_action="ignore")

    return wrap


def story_report(stories: DataFrame, requests: DataFrame, width: int = WRAP_WIDTH) -> DataFrame:
    """A printable story per call: theme heading, route label, the story wrapped to ``width`` columns and its line count.

    The label shows the route that the call asked about; it is null when none was logged.
    """
    label = requests.select("call_id", F.replace("route", F.lit(", "), F.lit(" → ")).alias("route_label"))
    wrapped = stories.join(label, "call_id", "left").select(
        "call_id",
        F.coalesce(theme_heading(F.col("theme")), F.lit("Unknown")).alias("heading"),
        "route_label",
        wrapper(width)(F.col("content")).alias("wrapped"),
    )
    return wrapped.select("*", F.array_size(F.split("wrapped", "\n")).alias("line_count"))

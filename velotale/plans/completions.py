"""Jobs over the model call log: cache, pending work, retries, costs, labels, reports and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.operators import completions as C
from velotale.operators import reports as Rep
from velotale.operators import stories as S
from velotale.plans.landed import Landed, cols
from velotale.plans.routes import latest_ride_route
from velotale.plans.routes import route_summary as route_summary_job
from velotale.session import run_dir
from velotale.sources.sinks import read_json, write_json, write_parquet

STORY_RECORD_SCHEMA = "athlete_id long, story string, generated_at string, model_used string, story_type string"
ROUTE_STORY_SCHEMA = (
    "athlete_id long, story string, route_info struct<data_source:string, locations:array<string>, "
    "location_count:int, activity_id:bigint, total_gps_points:int>, story_type string, data_source string"
)
PLACE_TEXT_SCHEMA = "request_key string, city string, history string, generated_at string, error string"


def completion_cache(spark: SparkSession, base: str) -> DataFrame:
    """The written reply cache: newest usable reply per request."""
    path = run_dir(spark, "completion_cache")
    write_parquet(C.completion_cache(Landed(spark, base).completions()), path)
    return cols(spark.read.parquet(path), "request_key, call_id, kind, model, content, requested_at")


def pending_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests still lacking a usable reply."""
    return C.pending_requests(Landed(spark, base).completions())


def retry_accounting(spark: SparkSession, base: str) -> DataFrame:
    """Attempts and first success per request."""
    return C.retry_accounting(Landed(spark, base).completions())


def completion_costs(spark: SparkSession, base: str) -> DataFrame:
    """Daily calls and tokens per model and kind."""
    return C.completion_costs(Landed(spark, base).completions())


def completion_error_rates(spark: SparkSession, base: str) -> DataFrame:
    """Failure shares per normalized model and kind."""
    return C.completion_error_rates(Landed(spark, base).completions())


def completion_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate latency quantiles per kind."""
    return C.completion_latency_quantiles(Landed(spark, base).completions())


def model_names(spark: SparkSession, base: str) -> DataFrame:
    """Model name spellings grouped by normal form."""
    return C.model_names(Landed(spark, base).completions())


def story_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How many of the three themes have a stored story, per athlete."""
    t = Landed(spark, base)
    return S.story_coverage(t.table("athletes"), S.newest_stories(t.completions()))


def story_labels(spark: SparkSession, base: str) -> DataFrame:
    """Headings and file names per story theme and data source."""
    c = Landed(spark, base).completions().where(F.col("kind") == "route_story")
    return Rep.story_labels(c)


def place_report(spark: SparkSession, base: str) -> DataFrame:
    """A text card per place-history call."""
    calls = C.distinct_calls(Landed(spark, base).completions().where(F.col("kind") == "place_history"))
    return Rep.place_card(calls)


def description_report(spark: SparkSession, base: str) -> DataFrame:
    """A text card per place-description call."""
    calls = C.distinct_calls(Landed(spark, base).completions().where(F.col("kind") == "place_description"))
    return Rep.description_card(calls)


def story_report(spark: SparkSession, base: str) -> DataFrame:
    """Printable stories with their route, wrapped to 80 columns."""
    t = Landed(spark, base)
    calls = C.distinct_calls(t.completions().where((F.col("kind") == "route_story") & C.usable_reply()))
    return Rep.story_report(calls, t.table("completion_requests"))


def write_stories(spark: SparkSession, base: str, out: str) -> None:
    """Write the newest story per athlete and theme as JSON Lines, one folder per theme.

    Only the theme folders written are replaced; other themes of earlier
    runs in ``out`` stay.
    """
    write_json(S.newest_stories(Landed(spark, base).completions()), out, partition_by=("story_type",))


def sink_stories(spark: SparkSession, base: str) -> DataFrame:
    """Story records written per theme and read back from the root folder."""
    out = run_dir(spark, "sink_stories")
    write_stories(spark, base, out)
    return cols(read_json(spark, out, STORY_RECORD_SCHEMA), "athlete_id, story_type, story, generated_at, model_used")


def story_staleness(spark: SparkSession, base: str) -> DataFrame:
    """Athletes whose newest story tells of another route than their latest ride's."""
    t = Landed(spark, base)
    return S.stale_stories(t.completions(), t.table("completion_requests"), latest_ride_route(spark, base))


def route_story_records(spark: SparkSession, base: str) -> DataFrame:
    """Stored stories with their athlete's route summary nested as ``route_info``."""
    stories = S.newest_stories(Landed(spark, base).completions())
    summary = route_summary_job(spark, base)
    info = F.struct("data_source", "locations", "location_count", "activity_id", "total_gps_points").alias("route_info")
    return stories.join(summary.select("athlete_id", "data_source", info), "athlete_id").select(
        "athlete_id", "story", "route_info", "story_type", "data_source"
    )


def sink_route_stories(spark: SparkSession, base: str) -> DataFrame:
    """Stories with route summaries written per theme and data source, read back."""
    out = run_dir(spark, "sink_route_stories")
    write_json(route_story_records(spark, base), out, partition_by=("story_type", "data_source"))
    return cols(read_json(spark, out, ROUTE_STORY_SCHEMA), "athlete_id, story_type, data_source, story, route_info")


def sink_place_texts(spark: SparkSession, base: str) -> DataFrame:
    """Place-history records from the call log written as JSON Lines and read back."""
    out = run_dir(spark, "sink_place_texts")
    write_json(S.place_history_records(Landed(spark, base).completions()), out)
    return cols(read_json(spark, out, PLACE_TEXT_SCHEMA), "request_key, city, history, generated_at, error")

"""Payload jobs: detail fields, current details, quarantine, fetch outcomes and error labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotale.operators import payloads as P
from velotale.operators.asof import join_as_of
from velotale.plans.landed import Landed, cols
from velotale.session import run_dir
from velotale.sources.sinks import write_parquet

DETAIL_COLUMNS = "activity_id, fetched_at, name, distance, moving_time, start_date, type, summary_polyline"


def activity_fields(spark: SparkSession, base: str) -> DataFrame:
    """Detail fields of every distinct successful payload that parses."""
    return cols(P.activity_fields(Landed(spark, base).table("activity_payloads")), DETAIL_COLUMNS)


def build_activity_details(spark: SparkSession, base: str, out: str) -> tuple[str, str]:
    """Write the current details table and the payload quarantine under ``out``; return both paths."""
    payloads = Landed(spark, base).table("activity_payloads")
    write_parquet(P.activity_details(payloads), f"{out}/details")
    write_parquet(P.payload_rejects(payloads), f"{out}/quarantine")
    return f"{out}/details", f"{out}/quarantine"


def activity_details(spark: SparkSession, base: str) -> DataFrame:
    """The written current-details table: newest parsed payload per activity."""
    details, _ = build_activity_details(spark, base, run_dir(spark, "activity_details"))
    return cols(spark.read.parquet(details), DETAIL_COLUMNS)


def payload_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Successful payloads whose body is not a usable JSON object."""
    return P.payload_rejects(Landed(spark, base).table("activity_payloads"))


def fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per activity, the detail fetch under the two-attempt rule."""
    return P.fetch_outcomes(Landed(spark, base).table("activity_payloads"))


def payload_error_classes(spark: SparkSession, base: str) -> DataFrame:
    """Labels of every failed detail response."""
    return P.payload_error_classes(Landed(spark, base).table("activity_payloads"))


def lookup_activity(spark: SparkSession, base: str) -> DataFrame:
    """Details attached to every landed activity id."""
    t = Landed(spark, base)
    ids = t.table("activities").select("activity_id").distinct()
    return P.lookup_activity(ids, P.activity_details(t.table("activity_payloads")))


def details_refetch(spark: SparkSession, base: str) -> DataFrame:
    """Current activities with missing or outdated detail payloads: the refetch list."""
    t = Landed(spark, base)
    return P.details_refetch(t.current(), P.activity_details(t.table("activity_payloads")))


def fetch_details(spark: SparkSession, base: str, transport_factory, **options) -> DataFrame:
    """Fetch the detail payload of every current activity once, written under the shared folder.

    Rows have the landed payload shape (activity_id, fetched_at,
    http_status, body) plus attempts and error, so they can be appended to
    the payload table and parsed by the same jobs.
    """
    from velotale.operators.enrich import materialize
    from velotale.operators.fetch import fetch_by_key

    ids = Landed(spark, base).current().select("activity_id")
    fetched = fetch_by_key(ids, "activity_id", transport_factory, **options)
    out = materialize(fetched, f"{run_dir(spark, 'fetch_details')}/payloads")
    return cols(out, "activity_id, fetched_at, http_status, body, attempts, error")


def details_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The landed version of the activity that was current when each of its details was fetched."""
    t = Landed(spark, base)
    found = join_as_of(t.table("activity_payloads"), t.table("activities"), "activity_id", "fetched_at", ["name", "type", "distance"])
    return found.withColumnRenamed("version_time", "version_fetched_at")

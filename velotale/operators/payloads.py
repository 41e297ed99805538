"""Activity detail payloads: parsing, quarantine, fetch outcomes and error labels.

Payloads are raw HTTP responses landed by a fetcher.  A 200 body should be a
JSON object describing the activity; other statuses carry an error object.
Parsing is done with Spark's JSON functions, inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotale.operators.common import newest_per_key

# Fields read from a detail body; absent keys parse as null.
DETAIL_SCHEMA = (
    "id long, name string, distance double, moving_time long, start_date timestamp, type string, "
    "map struct<summary_polyline: string>"
)

# Name given to an activity whose body has no name (or a null one).
UNKNOWN_NAME = "Unknown Activity"

# Lower-cased substrings that mark an authentication failure, and the
# markers of a missing permission (the scope marker is matched case-sensitively).
AUTH_MARKERS: tuple[str, ...] = ("unauthorized", "invalid", "expired", "401")
PERMISSION_SCOPE = "activity:read_permission"
PERMISSION_WORD = "missing"


def is_json_object(body: Column) -> Column:
    """True when ``body`` parses as a JSON object (arrays, scalars and truncated text do not)."""
    return F.json_object_keys(body).isNotNull()


def body_id(body: Column) -> Column:
    """The ``id`` field of a JSON body; null when absent or unparseable."""
    return F.from_json(body, "id long")["id"]


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per (activity_id, fetched_at); rows equal in both are copies."""
    return payloads.dropDuplicates(["activity_id", "fetched_at"])


def activity_fields(payloads: DataFrame) -> DataFrame:
    """Detail fields of every distinct 200 payload whose body is a JSON object.

    Columns: activity_id, fetched_at, name, distance, moving_time,
    start_date, type, summary_polyline, body_id.  Missing fields are null;
    a missing or null name becomes ``Unknown Activity``.
    """
    ok = distinct_payloads(payloads.where(F.col("http_status") == 200)).where(is_json_object(F.col("body")))
    parsed = ok.select("activity_id", "fetched_at", F.from_json("body", DETAIL_SCHEMA).alias("j"))
    return parsed.select(
        "activity_id",
        "fetched_at",
        F.coalesce(F.col("j.name"), F.lit(UNKNOWN_NAME)).alias("name"),
        F.col("j.distance").alias("distance"),
        F.col("j.moving_time").alias("moving_time"),
        F.col("j.start_date").alias("start_date"),
        F.col("j.type").alias("type"),
        F.col("j.map.summary_polyline").alias("summary_polyline"),
        F.col("j.id").alias("body_id"),
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """200 payloads whose body is not a usable JSON object, with a reason and the body length."""
    ok = distinct_payloads(payloads.where(F.col("http_status") == 200))
    reason = F.when(~is_json_object(F.col("body")), F.lit("unparseable")).when(
        ~F.coalesce(body_id(F.col("body")) == F.col("activity_id"), F.lit(False)), F.lit("id_mismatch")
    )
    return (
        ok.select("activity_id", "fetched_at", reason.alias("reason"), F.length("body").alias("body_length"))
        .where(F.col("reason").isNotNull())
    )


def activity_details(payloads: DataFrame) -> DataFrame:
    """Current details per activity: the newest parsed 200 payload whose body id matches."""
    fields = activity_fields(payloads).where(F.col("body_id") == F.col("activity_id")).drop("body_id")
    return newest_per_key(fields, ["activity_id"], ["fetched_at"])


def lookup_activity(activity_ids: DataFrame, details: DataFrame) -> DataFrame:
    """Attach details to each activity id; a missing lookup gives nulls and ``has_details`` false."""
    d = details.select(
        "activity_id",
        F.lit(True).alias("_found"),
        F.col("name").alias("detail_name"),
        F.col("distance").alias("detail_distance"),
        "summary_polyline",
    )
    return activity_ids.join(d, "activity_id", "left").select(
        "activity_id",
        F.coalesce("_found", F.lit(False)).alias("has_details"),
        "detail_name",
        "detail_distance",
        "summary_polyline",
    )


def is_auth_error(body: Column) -> Column:
    """The body names an authentication failure."""
    b = F.lower(body)
    cond = None
    for marker in AUTH_MARKERS:
        c = b.contains(marker)
        cond = c if cond is None else cond | c
    return cond


def is_permission_error(body: Column) -> Column:
    """The body names a missing permission."""
    return body.contains(PERMISSION_SCOPE) | F.lower(body).contains(PERMISSION_WORD)


def blocks_retry(body: Column) -> Column:
    """The lower-cased body names the missing read permission or anything missing: retrying cannot help."""
    b = F.lower(body)
    return b.contains(PERMISSION_SCOPE) | b.contains(PERMISSION_WORD)


def status_class(status: Column) -> Column:
    """'valid' for 200, 'expired' for 401, 'unexpected' otherwise."""
    return F.when(status == 200, "valid").when(status == 401, "expired").otherwise("unexpected")


def payload_error_classes(payloads: DataFrame) -> DataFrame:
    """Label each distinct failed response: auth, permission (independent flags), status class and message."""
    failed = distinct_payloads(payloads.where(F.col("http_status") != 200))
    body = F.col("body")
    return failed.select(
        "activity_id",
        "fetched_at",
        "http_status",
        is_auth_error(body).alias("is_auth"),
        is_permission_error(body).alias("is_permission"),
        status_class(F.col("http_status")).alias("status_class"),
        F.when(is_json_object(body), F.from_json(body, "message string")["message"]).alias("message"),
    )


def fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Per activity, the detail fetch under the two-attempt rule.

    Attempt 1 is the first landed response.  Only a 401 that does not name
    a missing permission is retried, once, with the next landed response.
    The ranking keeps at most two rows per activity before the shuffle.
    """
    w = Window.partitionBy("activity_id").orderBy("fetched_at")
    first_two = (
        distinct_payloads(payloads)
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= 2)
        .select("activity_id", "_n", "http_status", "body")
    )
    per_id = first_two.groupBy("activity_id").agg(
        F.max(F.when(F.col("_n") == 1, F.struct("http_status", "body"))).alias("a1"),
        F.max(F.when(F.col("_n") == 2, F.struct("http_status", "body"))).alias("a2"),
    )
    retried = (
        (F.col("a1.http_status") == 401)
        & ~F.coalesce(blocks_retry(F.col("a1.body")), F.lit(False))
        & F.col("a2").isNotNull()
    )
    last = F.when(retried, F.col("a2")).otherwise(F.col("a1"))
    return per_id.select(
        "activity_id",
        F.when(retried, 2).otherwise(1).alias("attempts"),
        last["http_status"].alias("final_status"),
        ((last["http_status"] == 200) & is_json_object(last["body"])).alias("ok"),
    )


def details_refetch(current: DataFrame, details: DataFrame) -> DataFrame:
    """Current activities whose details must be fetched again.

    reason 'missing': no parsed detail payload exists; 'stale': the newest
    one was fetched before the activity's newest version landed, so edits
    to name, type or distance are not reflected in it.
    """
    d = details.select("activity_id", F.col("fetched_at").alias("details_fetched_at"))
    joined = current.select("activity_id", "athlete_id", F.col("fetched_at").alias("activity_fetched_at")).join(
        d, "activity_id", "left"
    )
    reason = F.when(F.col("details_fetched_at").isNull(), "missing").when(
        F.col("details_fetched_at") < F.col("activity_fetched_at"), "stale"
    )
    return joined.select("activity_id", "athlete_id", "activity_fetched_at", "details_fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )

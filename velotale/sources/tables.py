"""Fixed schemas for the landed tables and a reader that never infers.

Timestamps are microseconds; ``timestamp`` columns are instants (UTC on disk),
``timestamp_ntz`` columns are wall-clock local times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "athletes": (
        "athlete_id long, username string, country string, timezone string, created_at timestamp, "
        "home_lat double, home_lng double"
    ),
    "activities": (
        "activity_id long, athlete_id long, name string, type string, start_date timestamp, "
        "start_date_local timestamp_ntz, distance double, moving_time long, elapsed_time long, "
        "fetched_at timestamp"
    ),
    "tracks": (
        "activity_id long, athlete_id long, fetched_at timestamp, resolution string, original_size int, "
        "latlng struct<data: array<array<double>>>"
    ),
    "activity_payloads": "activity_id long, fetched_at timestamp, http_status int, body string",
    "gazetteer": (
        "place_id long, town string, country string, lat double, lng double, population long, "
        "alt_names array<string>"
    ),
    "lat_bands": "priority int, min_lat double, max_lat double, candidates array<string>, is_default boolean",
    "fallback_places": "stop_no int, country string, town string",
    "city_requests": "request_id long, batch_id long, pos int, city string, requested_at timestamp",
    "completions": (
        "call_id long, request_key string, kind string, theme string, athlete_id long, town string, "
        "country string, model string, attempt int, status string, content string, prompt_tokens int, "
        "completion_tokens int, requested_at timestamp, latency_ms int"
    ),
    "completion_requests": (
        "call_id long, request_key string, model string, messages array<struct<role: string, content: string>>, "
        "max_tokens int, temperature double, route string"
    ),
    "activity_exports": "line_id long, file_name string, line_no long, exported_at timestamp, line string",
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))

"""Incremental maintenance of the current tables from landed files read as streams.

Each job reads a landing folder with Structured Streaming and applies every
micro-batch with ``foreachBatch`` to a bucketed Parquet table
(:class:`velotale.sources.upsert.BucketedTable`).  A batch rewrites only the
buckets it touches, and applying a batch is idempotent, so a batch replayed
after a failure or restart from the checkpoint changes nothing.
"""

from velotale.streaming.upserts import (
    CurrentActivitiesSink,
    DailyRideCountsSink,
    DetailsSink,
    ReplyCacheSink,
    TrackPointsSink,
    landing_stream,
    run_until_caught_up,
)

__all__ = [
    "CurrentActivitiesSink",
    "DailyRideCountsSink",
    "DetailsSink",
    "ReplyCacheSink",
    "TrackPointsSink",
    "landing_stream",
    "run_until_caught_up",
]

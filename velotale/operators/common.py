"""Small relational helpers used across the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per ``keys`` when ordered by ``order`` descending.

    Planned as a ranking window with limit 1: Spark applies a partial
    per-key limit before the shuffle, so repeated versions of a key are
    collapsed map-side and only one row per key and map task moves.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in cols])
    return df.withColumn("_newest", F.row_number().over(w)).where(F.col("_newest") == 1).drop("_newest")


def utc_wallclock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``, whatever the session time zone.

    Counted from the epoch: a way over local time would be an hour off when clocks go back.
    """
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(8,0)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wallclock(ts))


def iso_utc(ts: Column) -> Column:
    """An instant as ISO-8601 text in UTC with microseconds and a ``Z`` suffix."""
    return F.date_format(utc_wallclock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")

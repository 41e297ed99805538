"""Activity records: current versions, rides, recency ranking and history.

Activities are landed more than once; every question about "the" activity
uses its newest landed version, the row with the greatest ``fetched_at``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotale.operators.common import newest_per_key, utc_date

# Activity types, lower-cased, that count as bike rides.  No trimming is done,
# so 'Ride ' is not a ride, nor are VirtualRide, GravelRide or EBikeRide.
RIDE_TYPES: tuple[str, ...] = ("ride", "cycling")

# Names and ids of the activities given to an athlete without a recent ride.
DEFAULT_ACTIVITIES: tuple[tuple[int, str], ...] = ((1, "Default ride 1"), (2, "Default ride 2"))


def is_ride(type_col: Column | str = "type", types: Sequence[str] = RIDE_TYPES) -> Column:
    """True when the lower-cased type is exactly one of ``types``; null types are not rides."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(F.lower(c).isin(list(types)), F.lit(False))


def latest_versions(activities: DataFrame) -> DataFrame:
    """One row per activity: its newest landed version, columns unchanged."""
    return newest_per_key(activities, ["activity_id"], ["fetched_at"])


def bad_row(col_prefix: str = "") -> Column:
    """A landed row that cannot be current: it starts after it landed or has negative measures."""
    def c(name: str) -> Column:
        return F.col(f"{col_prefix}{name}")

    return F.coalesce(
        (c("start_date") > c("fetched_at"))
        | (c("moving_time") < 0)
        | (c("elapsed_time") < 0)
        | F.coalesce(c("distance") < 0, F.lit(False)),
        F.lit(False),
    )


def current_activities(activities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the current table and its quarantine from landed activity rows.

    Returns ``(current, quarantine)``.  ``current`` holds, per activity, the
    newest good row plus ``versions`` (distinct landing times of the id);
    ``quarantine`` holds the distinct bad rows with a ``reason``.  One
    aggregation by activity id does both the pick and the count, with
    partial aggregation before the shuffle.
    """
    cols = activities.columns
    flagged = activities.withColumn("_bad", bad_row())
    current = (
        flagged.groupBy("activity_id")
        .agg(
            F.count_distinct("fetched_at").cast("int").alias("versions"),
            F.max_by(F.struct(*cols), F.when(~F.col("_bad"), F.col("fetched_at"))).alias("_row"),
        )
        .where(F.col("_row").isNotNull())
        .select("_row.*", "versions")
    )
    reason = (
        F.when(F.col("start_date") > F.col("fetched_at"), "starts_after_landing")
        .when(F.col("moving_time") < 0, "negative_moving_time")
        .when(F.col("elapsed_time") < 0, "negative_elapsed_time")
        .otherwise("negative_distance")
    )
    quarantine = flagged.where("_bad").drop("_bad").dropDuplicates(["activity_id", "fetched_at"]).withColumn("reason", reason)
    return current, quarantine


# Columns that an export and the landed table both hold, in the order in which differences are named.
COMPARED: tuple[str, ...] = ("athlete_id", "distance", "elapsed_time", "moving_time", "name", "start_date", "start_date_local", "type")


def reconcile(exported: DataFrame, landed: DataFrame) -> DataFrame:
    """Per activity of either table, whether both agree.

    Columns: activity_id, ``status`` (only_exported, only_landed, same or
    different), ``fields`` (the columns that differ, joined with commas) and
    ``newer`` (exported or landed; null when one side is missing).  Times are
    compared in whole seconds, as exports hold no fractions.
    """

    def side(df: DataFrame, name: str, stamp: str) -> DataFrame:
        # Seconds and wall-clock text do not depend on the session's time zone.
        times = {"start_date": F.unix_seconds("start_date"), "start_date_local": F.date_format("start_date_local", "yyyy-MM-dd HH:mm:ss")}
        values = [times.get(c, F.col(c)).alias(c) for c in COMPARED]
        return df.select("activity_id", F.struct(*values, F.col(stamp).alias("stamp")).alias(name))

    both = side(exported, "e", "exported_at").join(side(landed, "l", "fetched_at"), "activity_id", "full")
    differ = F.concat_ws(",", *[F.when(~F.col(f"e.{c}").eqNullSafe(F.col(f"l.{c}")), F.lit(c)) for c in COMPARED])
    one_sided = F.when(F.col("l").isNull(), "only_exported").when(F.col("e").isNull(), "only_landed")
    status = F.coalesce(one_sided, F.when(differ == "", "same").otherwise("different"))
    return both.select(
        "activity_id",
        status.alias("status"),
        F.when(one_sided.isNull(), differ).otherwise("").alias("fields"),
        F.when(one_sided.isNull(), F.when(F.col("e.stamp") > F.col("l.stamp"), "exported").otherwise("landed")).alias("newer"),
    )


def filter_rides(current: DataFrame, types: Sequence[str] = RIDE_TYPES) -> DataFrame:
    """Keep the current activities that are bike rides."""
    return current.where(is_ride("type", types))


def recent_activities(current: DataFrame, n: int | None = 10) -> DataFrame:
    """Rank each athlete's activities newest first (start, then id, descending); keep rank <= n.

    With a limit, Spark plans a partial per-athlete top-n before the shuffle,
    so an athlete owning a large share of all activities sends at most n
    rows per map task.  ``n=None`` keeps every activity.
    """
    w = Window.partitionBy("athlete_id").orderBy(F.col("start_date").desc(), F.col("activity_id").desc())
    ranked = current.withColumn("rank", F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def latest_ride(
    current: DataFrame, n: int | None = 5, types: Sequence[str] = RIDE_TYPES, more: Sequence[str] = ()
) -> DataFrame:
    """Each athlete's newest ride among their ``n`` newest activities.

    The limit applies before the ride filter: an athlete whose n newest
    activities hold no ride has no row, even if an older ride exists.
    Columns: athlete_id, activity_id, start_date, rank and those named in ``more``.
    """
    recent = recent_activities(current, n).where(is_ride("type", types))
    chosen = recent.groupBy("athlete_id").agg(
        F.min_by(F.struct("activity_id", "start_date", "rank", *more), F.col("rank")).alias("_r")
    )
    return chosen.select("athlete_id", "_r.*")


def fallback_activities(
    athletes: DataFrame, chosen_rides: DataFrame, defaults: Sequence[tuple[int, str]] = DEFAULT_ACTIVITIES
) -> DataFrame:
    """Per athlete, the chosen ride with its stored type (source 'real') or the default activities (source 'default').

    The defaults are literals expanded per athlete, so no cross join is
    planned and defaults never meet real tracks.
    """
    default_rows = F.array(*[F.struct(F.lit(i).cast("long").alias("activity_id"), F.lit("Ride").alias("type")) for i, _ in defaults])
    joined = athletes.select("athlete_id").join(
        chosen_rides.select("athlete_id", "activity_id", "type"), "athlete_id", "left"
    )
    options = F.when(
        F.col("activity_id").isNotNull(),
        F.array(F.struct("activity_id", "type")),
    ).otherwise(default_rows)
    return joined.select(
        "athlete_id",
        F.explode(options).alias("_a"),
        F.when(F.col("activity_id").isNotNull(), "real").otherwise("default").alias("source"),
    ).select("athlete_id", "_a.activity_id", "_a.type", "source")


def activity_versions(activities: DataFrame) -> DataFrame:
    """Validity intervals of each activity's versions.

    A distinct landed row starts a new version when its name, type or
    distance differs (null-safe) from the row landed before it.
    """
    rows = activities.select("activity_id", "fetched_at", "name", "type", "distance").dropDuplicates()
    w = Window.partitionBy("activity_id").orderBy("fetched_at")

    def prev(c: str) -> Column:
        return F.lag(c).over(w)

    changed = (
        F.lag("fetched_at").over(w).isNull()
        | ~prev("name").eqNullSafe(F.col("name"))
        | ~prev("type").eqNullSafe(F.col("type"))
        | ~prev("distance").eqNullSafe(F.col("distance"))
    )
    starts = rows.withColumn("_start", changed).where("_start")
    wv = Window.partitionBy("activity_id").orderBy("fetched_at")
    return starts.select(
        "activity_id",
        F.row_number().over(wv).alias("version_no"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(wv).alias("valid_to"),
        F.lead("fetched_at").over(wv).isNull().alias("is_current"),
        "name",
        "type",
        "distance",
    )


def late_arrivals(activities: DataFrame, late_after_s: float = 30 * 86400) -> DataFrame:
    """How long after each activity ended it first landed; ``late`` beyond ``late_after_s``."""
    first = activities.groupBy("activity_id").agg(
        F.min_by(F.struct("fetched_at", "start_date", "elapsed_time"), F.col("fetched_at")).alias("_f")
    )
    ended_us = F.unix_micros("_f.start_date") + F.col("_f.elapsed_time") * F.lit(1_000_000)
    lag = (F.unix_micros("_f.fetched_at") - ended_us) / F.lit(1_000_000.0)
    return first.select(
        "activity_id",
        F.col("_f.fetched_at").alias("first_fetched_at"),
        lag.alias("lag_seconds"),
        (lag > F.lit(late_after_s)).alias("late"),
    )


def athlete_ride_stats(athletes: DataFrame, current: DataFrame, types: Sequence[str] = RIDE_TYPES) -> DataFrame:
    """Per athlete: ride and other counts, ride kilometres and hours, and the last ride start.

    Aggregated per athlete with partial aggregation first, then attached to
    every athlete, so athletes without activities get zeros.
    """
    ride = is_ride("type", types)
    totals = current.groupBy("athlete_id").agg(
        F.count_if(ride).alias("rides"),
        F.count_if(~ride).alias("other_activities"),
        F.sum(F.when(ride, F.col("distance"))).alias("_m"),
        F.sum(F.when(ride, F.col("moving_time"))).alias("_s"),
        F.max(F.when(ride, F.col("start_date"))).alias("last_ride_start"),
    )
    return athletes.select("athlete_id").join(totals, "athlete_id", "left").select(
        "athlete_id",
        F.coalesce("rides", F.lit(0)).cast("long").alias("rides"),
        F.coalesce("other_activities", F.lit(0)).cast("long").alias("other_activities"),
        F.coalesce(F.col("_m") / 1000.0, F.lit(0.0)).alias("ride_km"),
        F.coalesce(F.col("_s") / 3600.0, F.lit(0.0)).alias("ride_hours"),
        "last_ride_start",
    )


def monthly_ride_volume(rides: DataFrame) -> DataFrame:
    """Rides, riders and kilometres per month of local start (UTC start when the local one is missing)."""
    day = F.coalesce(F.to_date("start_date_local"), utc_date(F.col("start_date")))
    return (
        rides.withColumn("month", F.trunc(day, "month"))
        .groupBy("month")
        .agg(
            F.count("*").alias("rides"),
            F.count_distinct("athlete_id").alias("riders"),
            F.coalesce(F.sum("distance") / 1000.0, F.lit(0.0)).alias("km"),
        )
    )


def athlete_weekly_load(rides: DataFrame) -> DataFrame:
    """Rides, kilometres and moving hours per athlete and ISO week of local start (UTC start when the local one is missing).

    ``week`` is the date of the week's Monday.
    """
    day = F.coalesce(F.to_date("start_date_local"), utc_date(F.col("start_date")))
    return (
        rides.withColumn("week", F.trunc(day, "week"))
        .groupBy("athlete_id", "week")
        .agg(
            F.count("*").alias("rides"),
            F.coalesce(F.sum("distance") / 1000.0, F.lit(0.0)).alias("km"),
            (F.sum("moving_time") / 3600.0).alias("moving_hours"),
        )
    )


# Length of the stretches of time in which an athlete's recordings are put in order, in microseconds: 30 days.
PART_US = 30 * 86_400_000_000


def overlapping_recordings(current: DataFrame) -> DataFrame:
    """Groups of an athlete's activities that overlap in time, such as one ride recorded by two devices.

    A recording lasts from its start for its elapsed time (negative times
    count as zero).  Two overlap when each starts before the other ends, or
    when both start at the same instant; groups hold everything linked by
    overlaps.  ``extra_seconds`` is what the group would count twice.

    Recordings are put in order per athlete and stretch of time, and each
    stretch is told how far the earlier ones reach, so no task holds all
    recordings of an athlete.
    """
    start = F.unix_micros("start_date")
    spans = current.select("athlete_id", "activity_id", start.alias("a"), (start + F.greatest("elapsed_time", F.lit(0)) * 1_000_000).alias("b"))
    spans = spans.withColumn("part", F.floor(F.col("a") / PART_US))
    order = Window.partitionBy("athlete_id", "part").orderBy("a", "activity_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("athlete_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def carried(rows: DataFrame, total: Callable[[str], Column], names: Sequence[str]) -> DataFrame:
        """``rows`` with the ``total`` of each column over the athlete's earlier parts, of which there are few, as ``past_<name>``."""
        parts = rows.groupBy("athlete_id", "part").agg(*[total(n).alias(n) for n in names])
        past = parts.select("athlete_id", "part", *[total(n).over(earlier).alias(f"past_{n}") for n in names])
        return rows.join(past, ["athlete_id", "part"])

    spans = carried(spans, F.max, ["a", "b"])
    ended, begun = F.greatest(F.max("b").over(before), "past_b"), F.greatest(F.max("a").over(before), "past_a")
    apart = F.coalesce((F.col("a") >= ended) & (F.col("a") > begun), F.lit(True))
    marked = carried(spans.withColumn("fresh", apart.cast("int")), F.sum, ["fresh"])
    groups = marked.withColumn("group", F.coalesce("past_fresh", F.lit(0)) + F.sum("fresh").over(order))
    return (
        groups.groupBy("athlete_id", "group")
        .agg(
            F.timestamp_micros(F.min("a")).alias("first_start"),
            F.timestamp_micros(F.max("b")).alias("last_end"),
            F.count("*").alias("recordings"),
            F.sort_array(F.collect_list("activity_id")).alias("activity_ids"),
            ((F.sum(F.col("b") - F.col("a")) - (F.max("b") - F.min("a"))) / 1e6).alias("extra_seconds"),
        )
        .where("recordings > 1")
        .drop("group")
    )

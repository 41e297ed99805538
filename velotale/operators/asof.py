"""As-of joins: what was known about a key at a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotale.operators.common import utc_date


def join_as_of(moments: DataFrame, versions: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """For every distinct ``key`` and ``time`` of ``moments``, the newest row of ``versions`` that is not later.

    Columns: key, time, ``version_time`` and ``values`` of that row (null when
    there is none yet) and ``later_versions``, the number of distinct later
    times.  Rows of ``versions`` with the same key and time count as copies.

    Moments and versions are merged in time order within each key and month.
    What a month inherits comes from a small table of months, so a key with a
    very long history is spread over as many tasks as it has months.
    """
    month = F.trunc(utc_date(F.col("_t")), "month")
    seen = versions.select(key, F.col(time).alias("_t"), F.struct(F.col(time).alias("version_time"), *values).alias("_v"))
    asked = moments.select(key, F.col(time).alias("_t")).distinct().withColumn("_v", F.lit(None).cast(seen.schema["_v"].dataType))
    events = seen.dropDuplicates([key, "_t"]).unionByName(asked).withColumn("_month", month)
    # At the same instant a version counts before a moment.
    so_far = Window.partitionBy(key, "_month").orderBy("_t", F.col("_v").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.select(
        key, "_month", "_t", F.col("_v").isNull().alias("_asked"), F.last("_v", ignorenulls=True).over(so_far).alias("_v"), F.count("_v").over(so_far).alias("_n")
    ).where("_asked")
    months = events.groupBy(key, "_month").agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col("_t"))).alias("_last"), F.count("_v").alias("_versions"))
    before = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    inherited = months.select(
        F.col(key).alias("_key"),
        F.col("_month").alias("_m"),
        F.last("_last", ignorenulls=True).over(before).alias("_old"),
        (F.sum("_versions").over(Window.partitionBy(key)) - F.coalesce(F.sum("_versions").over(before), F.lit(0))).alias("_from_here"),
    )
    joined = within.join(inherited, F.col(key).eqNullSafe(F.col("_key")) & F.col("_month").eqNullSafe(F.col("_m")), "left")
    return joined.withColumn("_v", F.coalesce("_v", "_old")).select(
        key, F.col("_t").alias(time), "_v.*", (F.col("_from_here") - F.col("_n")).alias("later_versions")
    )

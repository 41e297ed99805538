"""Line de-duplication by overlapping windows of consecutive lines.

Single lines repeat everywhere (headings, menus, closings), so a line only
counts as repeated together with its neighbours: every run of three
consecutive lines is hashed, and all occurrences of a run but the first one in
the corpus are removed.  Only hashes and positions are shuffled; a run that a
large share of all documents holds is summed up before the shuffle.  The first
places of repeated runs are written down before they are joined, so that Spark
can spread the occurrences of a common run over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotale.session import run_dir

WINDOW_LINES = 3


def _windows(documents: DataFrame, window: int) -> DataFrame:
    """Every window of each text: its 128-bit ``key`` and its place ``at`` (doc_id, number of its first line)."""
    lines = documents.select("doc_id", F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)).alias("h"))
    long_enough = lines.where(F.size("h") >= window)
    return long_enough.select("doc_id", "h", F.explode(F.sequence(F.lit(1), F.size("h") - (window - 1))).alias("line")).select(
        F.struct(*[F.xxhash64(F.lit(seed), F.slice("h", F.col("line"), window)).alias(f"k{seed}") for seed in (1, 2)]).alias("key"),
        F.struct("doc_id", (F.col("line") - 1).alias("line")).alias("at"),
    )


def repeated_windows(documents: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Per document, the first lines (from 0, sorted) of windows that occur earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or further up in the same text.
    Documents without such windows have no row.
    """
    windows = _windows(documents, window)
    path = f"{run_dir(documents.sparkSession, 'line_dedup')}/firsts"
    windows.groupBy("key").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(path)
    firsts = documents.sparkSession.read.parquet(path)
    later = windows.join(firsts, "key").where(F.col("at") != F.col("first"))
    return later.groupBy("at.doc_id").agg(F.sort_array(F.collect_set("at.line")).alias("starts"))


def drop_repeated_lines(documents: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove from each ``text`` the lines covered by windows that occur earlier.

    Lines end at ``\\n`` and are compared exactly.  Covered lines of
    overlapping windows are merged; what is left keeps its order.  Returns the
    columns of ``documents`` with the new ``text``, then ``n_lines`` and
    ``n_removed``.  A null text stays null with zero lines, a text of fewer
    lines than a window is never changed, and a text whose lines all occur
    earlier becomes empty.
    """
    names = documents.columns
    found = repeated_windows(documents, window).select(F.col("doc_id").alias("_doc"), F.col("starts").alias("_starts"))
    joined = documents.join(found, documents["doc_id"] == found["_doc"], "left").drop("_doc")
    lines = F.split("text", "\n")
    # Between two covered stretches, and after the last, lies a gap of lines to keep.
    gaps = F.zip_with(
        F.concat(F.array(F.lit(0)), F.transform("_starts", lambda s: s + window)),
        F.concat(F.col("_starts"), F.array(F.size(lines))),
        lambda after, before: F.slice(lines, after + 1, F.greatest(before - after, F.lit(0))),
    )
    changed = joined.withColumn("_kept", F.when(F.col("_starts").isNotNull(), F.flatten(gaps)))
    n_lines = F.coalesce(F.array_size(lines), F.lit(0))
    return changed.select(
        *[F.coalesce(F.array_join("_kept", "\n"), "text").alias(c) if c == "text" else F.col(f"`{c}`") for c in names],
        n_lines.alias("n_lines"),
        F.when(F.col("_kept").isNotNull(), n_lines - F.size("_kept")).otherwise(0).alias("n_removed"),
    )

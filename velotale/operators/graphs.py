"""Graph jobs: connected components and a damped random-walk rank over place transitions.

Both are iterative DataFrame jobs that run until they have converged.  Each
round reads its predecessor once, and the state is cut from its lineage with
``checkpoint()`` into the session's reliable checkpoint folder, so a lost
executor recomputes at most the rounds since the last checkpoint.  No side of
a join is marked for broadcast: Spark picks the join by measured bytes and
splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.session import ensure_checkpoint_dir

# Name of the helper node that collects the rank of places without out-edges.
# It starts with a control character, so it cannot collide with a town name.
_SINK = "\u0000sink"


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has two columns of one orderable type, in any direction and with
    repeats and loops.  Returns ``node, component`` for every node that is not
    the smallest of its component; nodes without edges to others have no row.

    Alternating stars: first every node links its larger neighbours to its
    smallest one, then every node links its smaller neighbours to the smallest
    of them.  Both steps keep the components and never add edges, and long
    chains fold up in a logarithmic number of rounds.  The graph has converged
    when it is a set of stars, whatever the number of rounds.
    """
    a, b = edges.columns
    pairs = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    state = _checkpoint(pairs.distinct())
    while not _is_stars(state):
        both = state.unionByName(state.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("_m")).select("hi", F.least("hi", "_m").alias("_m"))
        large = both.join(least, "hi").where(F.col("lo") > F.col("hi")).select(F.col("lo").alias("hi"), F.col("_m").alias("lo"))
        large = _checkpoint(large.distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("_m"))
        folded = large.join(least, "hi").where(F.col("lo") != F.col("_m")).select(F.col("lo").alias("hi"), F.col("_m").alias("lo"))
        state = _checkpoint(folded.unionByName(least.withColumnRenamed("_m", "lo")).distinct())
    return state.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _is_stars(state: DataFrame) -> bool:
    """True when no node is both the smaller end of one edge and the larger end of another, or has two smaller ends."""
    chained = state.join(state.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi")
    if not chained.isEmpty():
        return False
    return state.groupBy("hi").count().where("count > 1").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node name in its connected component.

    ``nodes`` has ``town``; ``edges`` has ``from_town`` and ``to_town`` and is
    taken as undirected.  Columns: town, component, size.
    """
    found = component_labels(edges.select("from_town", "to_town"))
    labels = (
        nodes.select("town")
        .distinct()
        .join(found.withColumnRenamed("node", "town"), "town", "left")
        .select("town", F.coalesce("component", "town").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("town", "component", "size")


def place_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    check_every: int = 10,
) -> DataFrame:
    """Stationary rank of a damped random walk over weighted directed edges.

    ``nodes`` has ``town``; ``edges`` has ``from_town``, ``to_town`` and a
    positive ``weight``.  With probability ``damping`` the walk follows an
    out-edge in proportion to its weight, otherwise it jumps to a uniform
    node; a node without out-edges always jumps uniformly.  Runs until no
    rank moves by more than ``tolerance`` between rounds; each round shrinks
    the distance to the fixed point by ``damping``, so it always ends.

    The uniform jump from nodes without out-edges is carried by a helper
    node: it collects their rank in one round and spreads it evenly in the
    next.  At the fixed point this equals the usual formulation, and every
    round stays a single join and aggregation with no global scalar.
    """
    spark: SparkSession = nodes.sparkSession
    node_set = _checkpoint(nodes.select("town").distinct())
    n = node_set.count()
    if n == 0:
        return spark.createDataFrame([], "town string, rank double")
    edges = _checkpoint(edges.select("from_town", "to_town", "weight"))
    out_w = edges.groupBy("from_town").agg(F.sum("weight").alias("_out"))
    follow = edges.join(out_w, "from_town").select(
        F.col("from_town").alias("src"),
        F.col("to_town").alias("dst"),
        (F.lit(damping) * F.col("weight") / F.col("_out")).alias("coef"),
        F.lit(0.0).alias("const"),
    )
    teleport = node_set.select(
        F.col("town").alias("src"), F.col("town").alias("dst"), F.lit(0.0).alias("coef"), F.lit((1 - damping) / n).alias("const")
    )
    dangling = node_set.join(out_w, node_set["town"] == out_w["from_town"], "left_anti").select(
        F.col("town").alias("src"), F.lit(_SINK).alias("dst"), F.lit(1.0).alias("coef"), F.lit(0.0).alias("const")
    )
    spread = node_set.select(
        F.lit(_SINK).alias("src"), F.col("town").alias("dst"), F.lit(damping / n).alias("coef"), F.lit(0.0).alias("const")
    )
    edge_table = _checkpoint(follow.unionByName(teleport).unionByName(dangling).unionByName(spread))

    def step(state: DataFrame) -> DataFrame:
        return (
            state.join(edge_table, state["town"] == edge_table["src"])
            .groupBy(F.col("dst").alias("town"))
            .agg(F.sum(F.col("coef") * F.col("rank") + F.col("const")).alias("rank"))
        )

    start = node_set.select("town", F.lit(1.0 / n).alias("rank")).unionByName(
        dangling.select(F.lit(_SINK).alias("town"), F.lit(1.0 / n).alias("rank")).groupBy("town").agg(F.sum("rank").alias("rank"))
    )
    state = _checkpoint(start)
    moved = None
    while moved is None or moved > tolerance:
        current = state
        for _ in range(check_every - 1):
            current = step(current)
        # The last round of the cycle keeps the rank it started from, so the
        # largest move is one aggregate over the checkpointed state.
        last = step(current).join(current.withColumnRenamed("rank", "_prev"), "town", "full").select(
            "town", F.coalesce("rank", F.lit(0.0)).alias("rank"), F.coalesce("_prev", F.lit(0.0)).alias("_prev")
        )
        state = _checkpoint(last)
        moved = state.where(F.col("town") != _SINK).agg(F.max(F.abs(F.col("rank") - F.col("_prev")))).first()[0]
        state = state.drop("_prev")
    return node_set.join(state, "town", "left").select("town", F.coalesce("rank", F.lit(0.0)).alias("rank"))

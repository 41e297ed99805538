"""Light map lines: GPS tracks reduced to the points that shape them, as GeoJSON features."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotale.operators.tracks import PAIRS

DEGREE_M = 111_195.0

FEATURE_SCHEMA = (
    "type string, properties struct<activity_id: long, n_points: int, kept: int>, "
    "geometry struct<type: string, coordinates: array<array<double>>>"
)


def shaping_points(x: np.ndarray, y: np.ndarray, bound: float) -> np.ndarray:
    """Positions of the points to keep so that no dropped one is farther than ``bound`` from the line.

    Between two kept points the farthest one is kept too while it is beyond the bound.
    """
    kept = np.zeros(len(x), bool)
    kept[[0, -1]] = True
    open_ = [(0, len(x) - 1)]
    while open_:
        a, b = open_.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length else 0.0
        away = np.hypot(px - along * dx, py - along * dy)
        farthest = int(away.argmax())
        if away[farthest] > bound:
            middle = a + 1 + farthest
            kept[middle] = True
            open_ += [(a, middle), (middle, b)]
    return np.flatnonzero(kept)


def simplify(bound_m: float) -> Column:
    """A function from ``[lat, lng]`` pairs to the kept ones as ``[lng, lat]``.

    A batch of tracks stays one flat array of numbers, so that it takes no more
    memory in Python than its bytes.
    """

    @F.arrow_udf("array<array<double>>")
    def lines(tracks: pa.Array) -> pa.Array:
        ends, pairs = tracks.offsets.to_numpy(), tracks.values
        first, numbers = pairs.offsets.to_numpy()[:-1], pairs.values.to_numpy(zero_copy_only=False)
        kept = [np.empty((0, 2))]
        for a, b in pairwise(ends):
            lat, lng = numbers[first[a:b]], numbers[first[a:b] + 1]
            x = lng * DEGREE_M * np.cos(np.radians(lat[0]))
            at = shaping_points(x, lat * DEGREE_M, bound_m)
            kept.append(np.column_stack((lng[at], lat[at])))
        points = np.concatenate(kept)
        line_ends = np.cumsum([len(line) for line in kept], dtype=np.int32)
        flat = pa.ListArray.from_arrays(np.arange(0, points.size + 1, 2, dtype=np.int32), points.ravel())
        return pa.ListArray.from_arrays(line_ends, flat)

    return lines


def known_pairs() -> Column:
    """The stream's pairs without a null value."""
    return F.filter(PAIRS, lambda p: F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())


def line_features(rides: DataFrame, bound_m: float = 50.0) -> DataFrame:
    """One GeoJSON line per ride with at least two ``pairs`` (activity_id, pairs), within ``bound_m`` of all of them."""
    lines = rides.where(F.size("pairs") >= 2).select("activity_id", F.size("pairs").alias("n_points"), simplify(bound_m)("pairs").alias("line"))
    return lines.select(
        F.lit("Feature").alias("type"),
        F.struct("activity_id", "n_points", F.size("line").alias("kept")).alias("properties"),
        F.struct(F.lit("LineString").alias("type"), F.col("line").alias("coordinates")).alias("geometry"),
    )

"""Joint rides, similar rides, as-of versions, place mentions and map lines against plain search over all rows.

All rides, versions and stories here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata

import numpy as np
import pytest
from velotale.operators.encounters import rides_together
from velotale.operators.lines import shaping_points
from velotale.operators.similarity import similar_rides

EPOCH = dt.datetime(2024, 6, 1)


def metres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return round(2 * 6371008.8 * math.asin(math.sqrt(min(1, h))))


def test_dropped_points_stay_near_the_line():
    rng = np.random.default_rng(2)
    for n in (2, 3, 500):
        x, y = rng.normal(0, 40, (2, n)).cumsum(axis=1)
        kept = shaping_points(x, y, 50.0)
        assert kept[0] == 0 and kept[-1] == n - 1
        for a, b in zip(kept, kept[1:]):
            start, leg = np.array([x[a], y[a]]), np.array([x[b] - x[a], y[b] - y[a]])
            for i in range(a + 1, b):
                p = np.array([x[i], y[i]]) - start
                share = np.clip(p @ leg / (leg @ leg), 0, 1)
                assert np.linalg.norm(p - share * leg) <= 50
    # A straight line needs its ends only, a lasso whose ends meet also its far point.
    assert shaping_points(np.arange(100.0), np.zeros(100), 50.0).tolist() == [0, 99]
    assert shaping_points(np.array([0.0, 300.0, 0.0]), np.zeros(3), 50.0).tolist() == [0, 1, 2]

"""Seeded, partition-independent hashing for reproducible picks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *parts: Column) -> Column:
    """First 8 hex digits of md5('<seed>:<part1>:<part2>...') read as an unsigned number.

    Depends only on the values, never on partitioning or row order, so a
    rerun assigns the same picks; DuckDB computes the same number.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_pick(options: Column, seed: int, *parts: Column) -> Column:
    """Pick one element of the array ``options`` by :func:`seeded_hash` (0-based, modulo its size)."""
    index = F.pmod(seeded_hash(seed, *parts), F.array_size(options).cast("long")).cast("int")
    return F.get(options, index)

"""Benchmark decontamination: find test passages inside training documents.

The benchmark's word windows become a hash set that every task holds; each
document is scanned once and its words are looked up window by window.  A
window is only looked up when all of its words occur in the benchmark, and a
hash hit only counts when the words themselves agree.

The set has a fixed upper size.  A benchmark beyond it is taken in blocks,
each scanned over all documents in turn, so nothing is left out and memory
stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotale.session import run_dir

WINDOW_WORDS = 10

# Benchmark words held by each task at once; about 100 bytes each.
BLOCK_WORDS = 1_000_000

# Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)

_FOUND = "row long, doc_id long, n_words long, hit_words array<int>, items array<long>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of digits, letters a-z and non-ASCII characters; none for null."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


class PassageIndex:
    """Hash set of the word windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[int, dict[bytes, set[int]]] = {}
        for item, words in items:
            codes = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], dtype=np.int64)
            size = min(window, len(codes))
            for start in range(len(codes) - size + 1 if size else 0):
                found = owners.setdefault(size, {}).setdefault(codes[start : start + size].tobytes(), set())
                if item is not None:
                    found.add(item)
        self.owners = owners
        self.hashes = {
            size: np.unique(self._hash(np.frombuffer(b"".join(windows), dtype=np.int64).reshape(-1, size)))
            for size, windows in owners.items()
        }

    @staticmethod
    def _hash(windows: np.ndarray) -> np.ndarray:
        factors = np.random.default_rng(7).integers(1, 1 << 62, windows.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        return (windows.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Positions of the words inside any occurrence of a window, and the items these come from."""
        codes = np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))
        unknown = np.concatenate(([0], np.cumsum(codes == 0)))
        hit = np.zeros(len(codes), dtype=bool)
        items: set[int] = set()
        for size, hashes in self.hashes.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(codes) >= size else ()
            for at in range(0, len(starts), 1 << 16):
                block = starts[at : at + (1 << 16)]
                windows = codes[block[:, None] + np.arange(size)]
                keys = self._hash(windows)
                near = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
                for i in np.flatnonzero(hashes[near] == keys):
                    found = self.owners[size].get(windows[i].tobytes())
                    if found is not None:
                        hit[block[i] : block[i] + size] = True
                        items |= found
        return np.flatnonzero(hit), items


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """The benchmark's items, streamed in blocks of about ``block_words`` words."""
    block, held = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        words = words_of(text)
        if held and held + len(words) > block_words:
            yield block
            block, held = [], 0
        block.append((item, words))
        held += len(words)
    yield block


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Where the passages of ``benchmark`` (item_id, text) occur in ``documents`` (doc_id, text).

    A passage is any ``window`` consecutive words of an item, or all words of
    a shorter one.  Returns one row per document: ``doc_id``, ``n_words``,
    ``hit_words`` (positions of the words inside occurrences) and ``items``
    (ids of the items found).  Documents that share an id, or have none, have a
    row each.  Null and empty texts have no words and no hits;
    items without words are never found; an item without an id marks words but
    is not listed.  An empty benchmark finds nothing.
    """
    texts = documents.select(F.lit(0).cast("long").alias("row"), F.col("doc_id").cast("long"), "text")
    return _scan(texts, benchmark, window, block_words).drop("row")


def _scan(texts: DataFrame, benchmark: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """:func:`find_passages` with the column ``row`` of ``texts`` carried along."""
    spark = texts.sparkSession

    def scanned(texts: DataFrame, block: list) -> DataFrame:
        return texts.mapInArrow(_scanner(spark.sparkContext.broadcast(PassageIndex(block, window))), _FOUND)

    blocks = _blocks(benchmark, block_words)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return scanned(texts, first)
    # Rows are numbered once and for all, so that each finds its hits of all blocks again.
    path = f"{run_dir(spark, 'decontamination')}/texts"
    texts.withColumn("_n", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    places = numbered.select(F.col("_n").alias("row"), "doc_id", "text")
    found = reduce(DataFrame.unionByName, [scanned(places, block) for block in chain((first, second), blocks)]).groupBy("row", "doc_id")
    merged = found.agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    own = numbered.select(F.col("_n").alias("_row"), F.col("row").alias("_own"))
    return merged.join(own, merged["row"] == own["_row"]).select(
        F.col("_own").alias("row"), "doc_id", "n_words", "hit_words", "items"
    )


def _scanner(index):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            counts, found = [], []
            for text in batch.column(2):
                words = words_of(text.as_py())
                counts.append(len(words))
                found.append(index.value.scan(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(counts, pa.int64()),
                    pa.array([hit.tolist() for hit, _ in found], pa.list_(pa.int32())),
                    pa.array([sorted(items) for _, items in found], pa.list_(pa.int64())),
                ],
                ["row", "doc_id", "n_words", "hit_words", "items"],
            )

    return batches


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents without any benchmark passage; columns are unchanged.

    Each row is judged by its own text, also where ids are missing or shared.
    """
    texts = documents.select(F.xxhash64("text").alias("row"), F.col("doc_id").cast("long"), "text")
    found = _scan(texts, benchmark, window).where(F.size("hit_words") > 0).select(F.col("row").alias("_text"), F.col("doc_id").alias("_hit"))
    same = documents["doc_id"].eqNullSafe(found["_hit"]) & (F.xxhash64(documents["text"]) == found["_text"])
    return documents.join(found, same, "left_anti")

"""Long repeated byte strings across documents, found with run-length suffix indexes.

A byte is removed when it lies in a string of ``length`` bytes that also starts
earlier in the corpus.  One index over all texts would have to live in one
place, so the corpus is first cut where its content says so: every window of
``length`` bytes belongs to the smallest hash of the short strings in it, its
anchor, and neighbouring windows with one anchor form a region.  Equal strings
have equal anchors, so only regions that share one need comparing.

* Regions that are equal as a whole are settled by their hashes; this takes
  the inside of every copied passage, however often it was copied.
* A phrase that very many texts share, each in other surroundings, would bring
  too many regions to one anchor.  Such a crowd is dealt out by longer strings:
  every window reaches far enough to one side of its anchor to be told apart by
  the bytes there, and the string grows until no crowd is left.
* What is left are the edges of passages.  Their distinct regions are brought
  together by anchor and indexed: a run-length compressed Burrows-Wheeler
  transform, with the suffixes at run ends as samples.  The longest match of
  each suffix with its neighbour is computed at the samples only and streamed
  on from there, and stretches of long matches name the repeated windows.

Texts travel compressed, and only to attach marks to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotale.session import run_dir

LENGTH = 100

# Windows that share one anchor at most; the anchored strings have LENGTH - SPREAD + 1 bytes.
SPREAD = 80

# Bytes hashed at a time, which bounds memory for very long texts, and bytes indexed at a time.
_BLOCK = 1 << 20
_INDEX_BYTES = 1 << 20

# Regions that may share one anchor before they are dealt out by longer strings.
CROWD = 5000

# Bits for a place within a block.
_PLACE_BITS = np.uint64(21)
_PLACE_MASK = np.uint64((1 << 21) - 1)


class RegionHasher:
    """Cuts texts into regions of windows with one anchor, and hashes them."""

    def __init__(self, length: int = LENGTH, spread: int = SPREAD):
        self.length, self.spread = length, spread
        base = 0x9E3779B97F4A7C15
        size = _BLOCK + length + 1
        self.byte_values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.powers = self._powers(base, size)
        self.inverses = self._powers(pow(base, -1, 1 << 64), size)

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    def regions(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors, region hashes, first window starts, numbers of windows, and the anchors' places in their regions."""
        codes = np.frombuffer(data, dtype=np.uint8)
        for at in range(0, len(codes) - self.length + 1, _BLOCK):
            part = codes[at : at + _BLOCK + self.length - 1]
            n = len(part)
            sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(self.byte_values[part] * self.powers[:n], out=sums[1:])
            size = self.length - self.spread + 1
            short = _mixed((sums[size:] - sums[:-size]) * self.inverses[: n - size + 1])
            # The place in the low bits makes the leftmost of equal short strings the anchor.
            low = short >> _PLACE_BITS << _PLACE_BITS | np.arange(len(short), dtype=np.uint64)
            width = 1
            while width < self.spread:
                step = min(width, self.spread - width)
                low = np.minimum(low[:-step], low[step:])
                width += step
            starts = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
            ends = np.append(starts[1:], len(low))
            whole = (sums[ends + self.length - 1] - sums[starts]) * self.inverses[starts]
            places = (low[starts] & _PLACE_MASK).astype(np.int64)
            hashes = _mixed(whole + ends.astype(np.uint64) - starts.astype(np.uint64))
            yield short[places].view(np.int64), hashes.view(np.int64), starts + at, ends - starts, places - starts


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class RunLengthIndex:
    """Suffix order of a text with its run-length compressed Burrows-Wheeler transform."""

    def __init__(self, text: np.ndarray):
        self.text = text
        n = len(text)
        padded = np.concatenate((text, np.zeros(8, np.uint8)))
        keys = np.zeros(n, dtype=np.uint64)
        for i in range(8):
            keys = keys << np.uint64(8) | padded[i : i + n]
        self.levels: list[tuple[int, np.ndarray]] = []
        depth = 8
        while True:
            self.order = np.argsort(keys, kind="stable")
            ordered = keys[self.order]
            rank = np.empty(n, dtype=np.int64)
            rank[self.order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
            self.levels.append((depth, rank))
            if rank[self.order[-1]] == n - 1:
                break
            keys = rank * (n + 1)
            keys[: max(n - depth, 0)] += rank[depth:] + 1
            depth *= 2
        before = np.where(self.order > 0, text[self.order - 1].astype(np.int16), -1)
        # Rows where a run of the transform begins; the suffixes on both sides of the border are the samples.
        self.heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of suffixes ``a`` and ``b``."""
        n = len(self.text)
        a, b, start = a.copy(), b.copy(), a
        for depth, rank in reversed(self.levels):
            inside = (a + depth <= n) & (b + depth <= n)
            equal = inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
            a += depth * equal
            b += depth * equal
        going = np.ones(len(a), dtype=bool)
        for _ in range(7):
            inside = (a < n) & (b < n)
            going &= inside & (self.text[np.minimum(a, n - 1)] == self.text[np.minimum(b, n - 1)])
            a += going
            b += going
        return a - start

    def matches(self) -> np.ndarray:
        """For each suffix, the length it shares with the one before it in order.

        Inside a run the length only shrinks by one from each suffix to the
        next in the text, so it is streamed on from the last sample.
        """
        samples = self.order[self.heads]
        ends = np.zeros(len(self.text), dtype=np.int64)
        ends[samples[1:]] = self._common(samples[1:], self.order[self.heads[1:] - 1]) + samples[1:]
        ends[samples[0]] = samples[0]
        last = np.zeros(len(self.text), dtype=np.int64)
        last[samples] = samples
        return ends[np.maximum.accumulate(last)] - np.arange(len(self.text))

    def repeated(self, length: int, valid: np.ndarray) -> np.ndarray:
        """Which ``valid`` starts have a string of ``length`` bytes that starts at an earlier valid one too."""
        fresh = self.matches()[self.order] < length
        fresh[0] = True
        starts = np.flatnonzero(fresh)
        earliest = np.minimum.reduceat(np.where(valid[self.order], self.order, len(self.text)), starts)
        found = np.empty(len(self.text), dtype=bool)
        found[self.order] = self.order > earliest[np.cumsum(fresh) - 1]
        return found & valid


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and length of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist())


def _regions(texts: DataFrame, length: int) -> DataFrame:
    """Every region: its anchor, hash, place and number of windows."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RegionHasher(length)
        for batch in rows:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for anchors, hashes, starts, sizes, _ in hasher.regions((text.as_py() or "").encode("utf-8", "replace")):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors), pa.array(hashes), pa.array(np.full(len(starts), doc_id, np.int64)), pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32))],
                        ["anchor", "hash", "doc_id", "start", "n"],
                    )

    return texts.mapInArrow(_joined(batches), "anchor long, hash long, doc_id long, start int, n int")


def _joined(batches, rows_at_once: int = 100_000):
    """``batches`` with its small results put together."""

    def together(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches(rows):
            held.append(batch)
            n += batch.num_rows
            if n >= rows_at_once:
                yield pa.concat_batches(held)
                held, n = [], 0
        if held:
            yield pa.concat_batches(held)

    return together


def _packed(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the text's compressed bytes."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in rows:
            texts = [press.compress((text.as_py() or "").encode("utf-8", "replace")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "packed"])

    return documents.mapInArrow(batches, "doc_id long, packed binary")


def _written(table: DataFrame) -> DataFrame:
    """``table`` written to the session's shared folder and read again.

    A join with a grouped table that was written can be split where one key
    holds many rows; a join right behind the grouping can't.
    """
    folder = run_dir(table.sparkSession, "repeated_text")
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _cut(packed: DataFrame, wanted: DataFrame, length: int, places: bool = False) -> DataFrame:
    """The bytes of the regions ``wanted`` (anchor, doc_id, start, n), on request with the anchor's place in them."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, hasher = zstandard.ZstdDecompressor(), RegionHasher(length) if places else None
        for batch in rows:
            anchors, docs, starts, regions, at = [], [], [], [], []
            for doc_id, text, regions_of_text in zip(*(column.to_pylist() for column in batch.columns)):
                data = unpack.decompress(text)
                for region in regions_of_text:
                    start = region["start"]
                    anchors.append(region["anchor"])
                    docs.append(doc_id)
                    starts.append(start)
                    regions.append(data[start : start + region["n"] + length - 1])
                    at.append(int(next(hasher.regions(data[start : start + length]))[-1][0]) if hasher else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(regions, pa.binary()), pa.array(at, pa.int32())],
                ["anchor", "doc_id", "start", "region", "at"],
            )

    by_text = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("wanted"))
    return packed.join(by_text, "doc_id").mapInArrow(cut, "anchor long, doc_id long, start int, region binary, at int")


def _search(regions: DataFrame, length: int) -> DataFrame:
    """The repeated windows (doc_id, start, n) among regions (anchor, doc_id, start, region) with equal anchors."""

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, starts, parts in _blocks(rows):
            sizes = np.fromiter(map(len, parts), dtype=np.int64)
            firsts = np.cumsum(sizes) - sizes
            valid = np.ones(int(sizes.sum()), dtype=bool)
            for end in (firsts + sizes).tolist():
                valid[end - length + 1 : end] = False
            found = RunLengthIndex(np.frombuffer(b"".join(parts), dtype=np.uint8)).repeated(length, valid)
            out = [(docs[i], starts[i] + at - int(firsts[i]), n) for at, n in _runs(found) for i in (int(np.searchsorted(firsts, at, side="right")) - 1,)]
            columns = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "start", "n"]
            )

    together = regions.select("anchor", "doc_id", "start", "region").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return together.mapInArrow(search, "doc_id long, start int, n int")


def _dealt(regions: DataFrame, size: int, more: int, length: int) -> DataFrame:
    """Regions cut in two, each half under a string that is ``more`` bytes longer than the present ``size``.

    Windows that reach ``more`` bytes to the left of the string take these
    bytes to it; all others reach as far to its right.
    """
    windows = F.octet_length("region") - (length - 1)
    lefts = F.greatest(F.lit(0), F.least(windows, F.col("at") - (more - 1)))

    def half(first: Column, n: Column, string_at: Column) -> Column:
        region = F.substring("region", first + 1, n + (length - 1))
        anchor = F.xxhash64(F.substring("region", string_at + 1, F.lit(size + more)))
        return F.struct(anchor.alias("anchor"), (F.col("start") + first).alias("start"), region.alias("region"), (string_at - first).alias("at"), n.alias("n"))

    halves = F.array(half(F.lit(0), lefts, F.col("at") - more), half(lefts, windows - lefts, F.col("at")))
    return regions.select("doc_id", F.explode(halves).alias("half")).where("half.n > 0").select("doc_id", "half.*")


def _crowded(regions: DataFrame, length: int, crowd: int) -> Iterator[DataFrame]:
    """The repeated windows (doc_id, start, n) among regions whose anchors are shared by very many."""
    size = length - SPREAD + 1
    while size < length:
        more = (length - size + 1) // 2
        dealt = _written(_dealt(regions, size, more, length))
        size += more
        firsts = _written(dealt.groupBy("anchor", "region").agg(F.min(F.struct("doc_id", "start", "at")).alias("own")))
        later = dealt.join(firsts, ["anchor", "region"]).where(F.struct("doc_id", "start") != F.struct("own.doc_id", "own.start"))
        yield later.select("doc_id", "start", "n")
        uses = _written(firsts.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1"))
        mixed = firsts.join(uses, "anchor").select("anchor", "region", "own.*", "uses")
        yield _search(mixed.where(F.col("uses") <= crowd), length)
        regions = mixed.where(F.col("uses") > crowd)
        if regions.isEmpty():
            return


def _blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Regions in blocks of about ``_INDEX_BYTES`` that keep equal anchors together."""
    docs, starts, regions, held, last = [], [], [], 0, None
    for batch in rows:
        for anchor, doc_id, start, region in zip(*(column.to_pylist() for column in batch.columns)):
            if held >= _INDEX_BYTES and anchor != last:
                yield docs, starts, regions
                docs, starts, regions, held = [], [], [], 0
            docs.append(doc_id)
            starts.append(start)
            regions.append(region)
            held += len(region)
            last = anchor
    if regions:
        yield docs, starts, regions


def repeated_windows(texts: DataFrame, packed: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Starts of strings of ``length`` bytes that also start earlier: ``doc_id``, first ``start`` and number ``n``.

    ``packed`` holds the compressed ``texts``.  Regions whose anchor occurs
    once are dropped; the others are written to the session's shared folder,
    so that the texts are hashed no more than twice.  Anchors with more than
    ``crowd`` regions are dealt out by longer strings before they are indexed.
    """
    regions = _regions(texts, length)
    shared = (
        regions.groupBy("anchor")
        .agg(F.count("*").alias("uses"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        .where("uses > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("mixed"), (F.col("uses") > crowd).alias("crowded"))
    )
    hits = _written(regions.join(_written(shared), "anchor"))
    own = F.min(F.struct("doc_id", "start", "n")).alias("own")
    firsts = _written(hits.groupBy("anchor", "hash").agg(own, F.max("mixed").alias("mixed"), F.max("crowded").alias("crowded")))
    own_place = F.struct("own.doc_id", "own.start")
    later = hits.drop("mixed", "crowded").join(firsts, ["anchor", "hash"]).where(F.struct("doc_id", "start") != own_place)
    found = later.select("doc_id", "start", "n")
    edges = firsts.where("mixed").select("anchor", "crowded", "own.*")
    found = found.unionByName(_search(_cut(packed, edges.where("not crowded"), length), length))
    if not firsts.where("mixed and crowded").isEmpty():
        for part in _crowded(_cut(packed, edges.where("crowded"), length, places=True), length, crowd):
            found = found.unionByName(part)
    return found


def remove_repeated_text(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Every document without the bytes that lie in a string of ``length`` bytes that starts earlier.

    Earlier means in a smaller ``doc_id``, or further up in the same text;
    strings are judged on the input and may overlap.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``,
    the remaining bytes.  Null texts count as empty, texts shorter than
    ``length`` stay whole, and of texts with equal content the first stays.
    Documents without an id are documents of their own and come first.
    Other columns are ignored.
    """
    # Documents without an id get numbers below all others, one each.
    unnumbered = F.lit(-(2**63)) + F.monotonically_increasing_id()
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), unnumbered).alias("doc_id"), "text")
    packed = _packed(texts)
    marks = repeated_windows(texts, packed, length, crowd).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("marks"))

    def remove(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in rows:
            out = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = unpack.decompress(text.as_py())
                kept, done, removed, spans = [], 0, 0, 0
                for mark in found.as_py() or ():
                    start, end = mark["start"], mark["start"] + mark["n"] + length - 1
                    if start > done or not spans:
                        spans += 1
                        kept.append(data[done:start])
                        removed += end - start
                    else:
                        removed += max(end - done, 0)
                    done = max(done, end)
                kept.append(data[done:])
                out.append((len(data), removed, spans, b"".join(kept)))
            columns = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    left = packed.join(marks, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return left.withColumn("doc_id", F.when(F.col("doc_id") >= -(2**62), F.col("doc_id")))

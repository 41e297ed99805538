"""Ranked full-text search: the best documents for each query text, found by bounds on stretches of documents.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
only A to Z are lower-cased.  A term weighs more the fewer documents hold it,
and its impact on a document grows with its occurrences and falls with the
document's length; a document's score is the sum over the query's terms.

Each task indexes its documents in groups.  A term's posting list has a sparse
table that gives its greatest impact in any stretch of documents at once, and
the sum over the query's terms bounds every score in the stretch.  The search
takes the stretches of highest bound first and splits each at the document of
greatest impact, which is scored exactly.  It ends when no bound reaches the
k-th best score, which later groups of the task start from.

All documents are indexed and statistics cover all of them.  Queries are held
in memory by every task, in blocks of at most :data:`BLOCK_BYTES` of terms;
each further block reads the documents once more.

Defined cases: null and empty texts have no terms; rows with the same
``item_id`` are one query with the terms of all; a null ``item_id`` or
``doc_id`` is an id like any other and comes first among equals; documents
that share an id are ranked one by one; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotale.session import run_dir

BLOCK_BYTES = 8_000_000
# Documents of one index; their numbers fit the low bits of a packed posting.
GROUP_BITS = 12
GROUP_DOCS = 1 << GROUP_BITS
# Stretches that are split at once: few at first, while the k-th best score is still low.
FIRST_SPLITS, MOST_SPLITS = 32, 1024

_NO_ID = np.iinfo(np.int64).min
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, in UTF-8."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split() if text else []


def _queries(benchmark: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Blocks of ``(item_id, distinct terms)``, each within :data:`BLOCK_BYTES` but for single larger queries."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").sort("item_id")
    block: list[tuple[int | None, set[bytes]]] = []
    size = 0
    for item_id, text in rows.toLocalIterator():
        terms = set(terms_of(text))
        if not terms:
            continue
        if block and block[-1][0] == item_id:
            size += sum(map(len, terms - block[-1][1]))
            block[-1][1].update(terms)
            continue
        if block and size + sum(map(len, terms)) > BLOCK_BYTES:
            yield [(i, sorted(t)) for i, t in block]
            block, size = [], 0
        block.append((item_id, terms))
        size += sum(map(len, terms))
    if block:
        yield [(i, sorted(t)) for i, t in block]


POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def _count_terms(numbers: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's length and how often it holds the terms in ``numbers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, terms, counts = [], [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = Counter(terms_of(text.as_py()))
                if found:
                    known = sorted((numbers[t], found[t]) for t in found.keys() & numbers.keys())
                    ids.append(doc_id)
                    lengths.append(found.total())
                    terms.append([t for t, _ in known])
                    counts.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["doc_id", "n_terms", "terms", "counts"],
            )

    return run


class _Index:
    """Posting lists of one group of documents with a sparse table of greatest impacts over them.

    Documents are numbered so that those of similar length and terms are
    neighbours, which keeps the bounds of a stretch close to its scores.
    """

    def __init__(self, postings: pa.Table, n_terms: int, mean: tuple[int, int]):
        documents, total = mean
        counts = postings["counts"].combine_chunks()
        per_doc = np.diff(counts.offsets.to_numpy())
        tf = counts.flatten().to_numpy().astype(np.int64)
        term = postings["terms"].combine_chunks().flatten().to_numpy()
        length = 50 + 50 * postings["n_terms"].to_numpy() * documents // total
        doc = np.repeat(np.arange(len(per_doc)), per_doc)
        impact = 1_000_000_000 * tf // (1000 * tf + 20 * length[doc])
        lead = np.full(len(per_doc), -1)
        by_count = np.lexsort((tf, doc))
        lead[doc[by_count]] = term[by_count]
        order = np.lexsort((length, lead))
        number = np.empty_like(order)
        number[order] = np.arange(len(order))
        self.size = len(order)
        self.ids = postings["doc_id"].fill_null(_NO_ID).to_numpy()[order]
        doc = number[doc]
        by_term = np.lexsort((doc, term))
        self.doc = doc[by_term]
        self.starts = np.searchsorted(term[by_term], np.arange(n_terms + 1))
        # Level j holds the greatest of 2^j neighbouring postings; the low bits name its document.
        levels = [(impact[by_term] << GROUP_BITS) | self.doc]
        longest = int(np.diff(self.starts).max(initial=0))
        while 2 << (len(levels) - 1) <= longest:
            below, step = levels[-1], 1 << (len(levels) - 1)
            levels.append(np.concatenate([np.maximum(below[:-step], below[step:]), below[-step:]]))
        self.table = np.stack(levels)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of all documents that can be among the ``k`` best and score ``least`` or more."""
        here = (self.starts[terms + 1] > self.starts[terms]) & (weights > 0)
        terms, weights = terms[here], weights[here][:, None]
        if not len(terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        # Per term and document, the place of the first posting that is not before the document.
        place = np.zeros((len(terms), self.size + 1), np.int64)
        for row, (a, b) in zip(place, zip(self.starts[terms], self.starts[terms + 1])):
            row[self.doc[a:b] + 1] = 1
            row[0] = a
        np.cumsum(place, axis=1, out=place)

        def bounds(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Upper bound of the scores in every stretch, and the document of greatest impact in it."""
            a, b = place[:, lo], place[:, hi]
            level = np.frexp(np.maximum(b - a, 1))[1] - 1
            top = np.maximum(self.table[level, np.minimum(a, self.doc.size - 1)], self.table[level, b - (1 << level)])
            top[a == b] = 0
            impacts = (top >> GROUP_BITS) * weights
            return impacts.sum(axis=0), top[impacts.argmax(axis=0), np.arange(len(lo))] & (GROUP_DOCS - 1)

        def scores(doc: np.ndarray) -> np.ndarray:
            a = place[:, doc]
            impacts = (self.table[0, np.minimum(a, self.doc.size - 1)] >> GROUP_BITS) * weights
            return np.where(place[:, doc + 1] > a, impacts, 0).sum(axis=0)

        lo, hi = np.array([0]), np.array([self.size])
        bound, split = bounds(lo, hi)
        found, reached = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        best = np.empty(0, np.int64)
        splits = FIRST_SPLITS
        while True:
            open_ = bound >= least
            lo, hi, bound, split = lo[open_], hi[open_], bound[open_], split[open_]
            if not len(lo):
                return np.concatenate(found), np.concatenate(reached)
            highest = np.argpartition(-bound, splits)[:splits] if len(bound) > splits else np.arange(len(bound))
            score = scores(split[highest])
            good = score >= least
            found.append(split[highest][good])
            reached.append(score[good])
            best = np.concatenate([best, score[good]])
            if len(best) >= k:
                best = np.partition(best, len(best) - k)[-k:]
                least = max(least, int(best[0]))
            new_lo = np.concatenate([lo[highest], split[highest] + 1])
            new_hi = np.concatenate([split[highest], hi[highest]])
            filled = new_lo < new_hi
            new_lo, new_hi = new_lo[filled], new_hi[filled]
            new_bound, new_split = bounds(new_lo, new_hi)
            rest = np.ones(len(lo), bool)
            rest[highest] = False
            lo, hi = np.concatenate([lo[rest], new_lo]), np.concatenate([hi[rest], new_hi])
            bound, split = np.concatenate([bound[rest], new_bound]), np.concatenate([split[rest], new_split])
            splits = min(2 * splits, MOST_SPLITS)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, GROUP_DOCS - sum(b.num_rows for b in held))
            held.append(part)
            batch = batch.slice(part.num_rows)
            if sum(b.num_rows for b in held) == GROUP_DOCS:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _search_groups(
    queries: list[np.ndarray], weights: np.ndarray, mean: tuple[int, int], k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's ``k`` best documents per query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(queries)
        for postings in _groups(batches):
            index = _Index(postings, len(weights), mean)
            for number, terms in enumerate(queries):
                ids, scores = best[number]
                least = int(scores[-1]) if len(scores) == k else 1
                docs, reached = index.search(terms, weights[terms], k, least)
                if len(docs):
                    ids, scores = np.concatenate([ids, index.ids[docs]]), np.concatenate([scores, reached])
                    first = np.lexsort((ids, -scores))[:k]
                    best[number] = ids[first], scores[first]
        for number, (ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), number, np.int32)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                names=["query", "doc_id", "score"],
            )

    return run


def search_documents(documents: DataFrame, benchmark: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best of ``documents`` (doc_id, text) for every text of ``benchmark`` (item_id, text).

    Columns: item_id, ``rank`` (from 1), doc_id and ``score``; equal scores go
    by ascending doc_id, and documents without any of the terms have no row.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    results = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for block in _queries(benchmark):
        numbers = {term: i for i, term in enumerate(sorted({t for _, terms in block for t in terms}))}
        path = f"{run_dir(spark, 'ranked_search')}/postings"
        texts.mapInArrow(_count_terms(numbers), POSTINGS).write.parquet(path)
        postings = spark.read.schema(POSTINGS).parquet(path)
        n_docs, n_all = postings.agg(F.count("*"), F.sum("n_terms")).first()
        if not n_docs:
            continue
        holders = np.zeros(len(numbers), np.int64)
        for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
        queries = [np.array([numbers[t] for t in terms]) for _, terms in block]
        found = postings.mapInArrow(_search_groups(queries, weights, (n_docs, n_all), k), "query int, doc_id long, score long")
        items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query int, item_id long")
        results.append(found.join(items, "query").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")

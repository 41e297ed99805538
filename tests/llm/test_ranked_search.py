"""Ranked search against scores of every document, one by one.

The texts of the small tables are made up for the test.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from velotale.llm import queries
from velotale.llm import ranked_search as R

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def all_scores(documents, benchmark, k):
    """Every query's ``k`` best by scoring all documents."""
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(UPPER)))) for doc_id, text in documents]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_all = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    items = defaultdict(set)
    for item_id, text in benchmark:
        items[item_id].update(TERM.findall((text or "").translate(UPPER)))
    rows = set()
    for item_id, terms in items.items():
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in terms}
        scored = []
        for doc_id, c in counts:
            m = 100 - 50 + (50 * c.total() * n_docs) // n_all
            score = sum(w * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weights.items() if c[t])
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        scored.sort()
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(scored[:k], 1)}
    return rows


def rows_of(df):
    found = [tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_scoring_every_document(spark, data_root):
    base = f"{data_root}/sf0.01"
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()
    assert rows_of(queries.ranked_documents(spark, base)) == all_scores(documents, benchmark, 50)


@pytest.mark.parametrize("seed", range(3))
def test_ties_blocks_and_small_groups(spark, monkeypatch, seed):
    rng = random.Random(seed)
    words = ["Tram", "tram", "bell", "Été", "été", "rare%d" % seed, "x1", "-", "canal_boat"]
    documents = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 3, 30])))) for i in range(400)]
    documents += [(7, "tram bell"), (None, "tram"), (None, None), (500, "bell " * 100_000)]
    benchmark = [(1, "Tram, été!"), (2, "bell canal"), (2, "RARE%d" % seed), (3, "nothing known"), (4, None), (None, "x1 x1")]
    monkeypatch.setattr(R, "BLOCK_BYTES", 12)
    monkeypatch.setattr(R, "FIRST_SPLITS", 2)
    got = R.search_documents(
        spark.createDataFrame([(*d, "en") for d in documents], "doc_id long, text string, rank string").repartition(3),
        spark.createDataFrame([(*b, 0) for b in benchmark], "item_id long, text string, score int"),
        k=20,
    )
    assert rows_of(got) == all_scores(documents, benchmark, 20)


def test_nothing_to_search(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert R.search_documents(documents, benchmark.limit(0)).count() == 0
    assert R.search_documents(documents.limit(0), benchmark).count() == 0
    # A term that every document holds weighs nothing.
    assert R.search_documents(documents, benchmark).count() == len(all_scores([(1, "a b")], [(1, "b c")], 50))

"""How many products the vector search computes on made-up vectors of varied length, dealt over eight tasks."""

from __future__ import annotations

import numpy as np

from velotale.llm.vector_search import BUCKET_ROWS, QueryBlock


class Counting(QueryBlock):
    products = 0

    def _verify(self, rows, ids, *others):
        self.products += len(rows) * len(ids)
        return super()._verify(rows, ids, *others)


def test_most_products_are_pruned():
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(size=(40_000, 16)) * rng.lognormal(4, 1, (40_000, 1)))
    order = np.argsort(-np.linalg.norm(vectors, axis=1))
    ids, asked = np.arange(40_000), order[::500]
    start = QueryBlock(asked, vectors[asked], 5)
    start.search(order[:BUCKET_ROWS], vectors[order[:BUCKET_ROWS]])
    products, found = 0, []
    for task in np.array_split(order, 8):
        block = Counting(asked, vectors[asked], 5, start.floor)
        for at in range(0, len(task), BUCKET_ROWS):
            part = task[at : at + BUCKET_ROWS]
            found.append(block.search(ids[part], vectors[part]))
        products += block.products
    assert products < 0.4 * len(asked) * len(vectors)
    query, vec, score = (np.concatenate(f) for f in zip(*found))
    for number, own in enumerate(asked):
        all_scores = vectors @ vectors[own]
        all_scores[own] = -np.inf
        assert sorted(score[query == number])[-5:] == sorted(all_scores)[-5:]

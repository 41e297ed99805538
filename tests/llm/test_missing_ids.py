"""Documents without an id and rows that share one, in every operator and stage; all texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from velotale.llm import decontamination, line_dedup, near_duplicates, queries, repeated_text, vector_search

LINES = "\n".join(f"line number {i} of a text that comes again and again" for i in range(6))
LEAK = "one two three four five six seven eight nine ten eleven"


@pytest.fixture
def documents(spark):
    rows = [
        (None, "The tram runs along the old canal every morning."),
        (None, f"Before {LEAK} after."),
        (None, LINES),
        (4, LINES),
        (5, f"Again {LEAK} after."),
        (5, "A second text with the id of another, about bells and boats."),
        (6, None),
        (None, None),
        (7, "12 34"),
    ]
    return spark.createDataFrame([(*r, "en", "s", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")


@pytest.mark.parametrize("block_words", [1000, 5])
def test_each_row_has_its_own_hits(spark, documents, block_words):
    benchmark = spark.createDataFrame([(1, LEAK), (2, "bells and boats"), (3, "nowhere to be found")], "item_id long, text string")
    found = decontamination.find_passages(documents, benchmark, block_words=block_words).collect()
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, len(r.hit_words), r.items) for r in found)
    texts = [(d.doc_id, len(decontamination.words_of(d.text)), 11 * (LEAK in (d.text or "")) + 3 * ("bells and boats" in (d.text or ""))) for d in documents.collect()]
    assert got == sorted((i is None, i or 0, n, hit, {0: [], 11: [1], 3: [2]}[hit]) for i, n, hit in texts)
    left = decontamination.drop_contaminated(documents, benchmark).collect()
    assert len(left) == 6 and not any(LEAK in (r.text or "") or "bells" in (r.text or "") for r in left)


def test_nothing_is_lost_without_an_id(spark, documents):
    unique = near_duplicates.drop_near_duplicates(documents)
    assert unique.where("doc_id is null").count() == 4
    assert line_dedup.drop_repeated_lines(documents).where("doc_id is null and text is not null").count() == 3
    left = {(r.doc_id, r.n_removed) for r in repeated_text.remove_repeated_text(documents).collect()}
    assert (None, 0) in left and (4, len(LINES)) in left


def test_pipeline_stages_keep_documents_without_an_id(spark, documents, tmp_path):
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
    # The leak and the texts without letters are gone; the repeated lines stay where they came first.
    kept = [r.text for r in docs.where("doc_id is null").collect()]
    assert sorted(kept) == sorted([LINES, "The tram runs along the old canal every morning."])


def test_repeated_query_vectors_count_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [1.0, 1.0]), (3, [5.0])]
    table = vector_search.quantize(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in vector_search.top_k(table, table.where("vec_id = 0"), k=2).collect()]
    assert sorted(got) == [(0, 1, 1, 256 * 512), (0, 2, 2, 256 * 256)]


def test_held_out_is_never_null(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_languages(spark, str(tmp_path)).where(F.col("held_out").isNull()).count() == 0

"""Quality rules: held-out accuracy, agreement of rules and score, and odd rows.

The texts of the small tables are made up for the test.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from velotale.llm import queries
from velotale.llm import text_quality as Q


def test_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    scored = queries.document_quality(spark, base)
    assert scored.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality is not null")
    held = scored.join(labels, "doc_id").where("held_out").select("quality", "predicted", "score").collect()
    assert scored.count() == spark.read.parquet(f"{base}/documents.parquet").count()
    right = {q: [r.predicted == q for r in held if r.quality == q] for q in (0, 1)}
    assert len(held) > 500
    assert sum(right[0]) > 0.95 * len(right[0]) and sum(right[1]) > 0.99 * len(right[1])
    assert all(0 <= r.score <= 1 for r in held)


def test_statistics(spark, tmp_path):
    rows = [(1, "Go go GO 42!\nYes, yes."), (2, ""), (3, None), (4, "a " * 200_000), (5, "a a a a"), (None, "## x")]
    documents = spark.createDataFrame([(*r, 9.0) for r in rows], "doc_id long, text string, digits double")
    got = {r.doc_id: r.asDict() for r in Q.write_statistics(documents, f"{tmp_path}/stats").collect()}
    assert got[1]["digits"] == pytest.approx(2 / 22)
    assert got[1]["capitals"] == pytest.approx(4 / 22)
    assert got[1]["exclamations"] == pytest.approx(1 / 22)
    assert got[1]["line_length"] == 3
    assert got[1]["repeated_words"] == 0
    assert got[5]["repeated_words"] == 0.75
    assert got[4]["repeated_words"] == pytest.approx(1, abs=1e-4)
    assert got[None]["symbols"] == 0.5
    assert all(value == 0 for doc in (2, 3) for name, value in got[doc].items() if name != "doc_id")


def test_paths_become_rules():
    tree = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 0.5)
   If (feature 1 > 2.0E-4)
    Predict: 0.0
   Else (feature 1 <= 2.0E-4)
    Predict: 1.0
  Else (feature 0 > 0.5)
   Predict: 1.0
"""
    a, b = ("a", "<=", 0.5), ("a", ">", 0.5)
    expected = {(a,), (a, ("b", ">", 2e-4)), (a, ("b", "<=", 2e-4)), (b,)}
    assert {rule.parts for rule in Q.paths_of_tree(tree, ["a", "b"])} == expected


def test_score_adds_the_weights_of_rules(spark):
    model = Q.RuleModel(0.5, ((Q.Rule((("a", "<=", 1.0), ("b", ">", 0.0))), 2.0), (Q.Rule((("b", "<=", 0.0),)), -1.0)))
    rows = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (0.0, 0.0)], "a double, b double").select(model.score()).collect()
    assert [r[0] for r in rows] == pytest.approx([1 / (1 + math.exp(-x)) for x in (2.5, 0.5, -0.5)])


def test_missing_labels(spark, tmp_path):
    documents = spark.createDataFrame([(1, "Good."), (2, "Bad."), (3, None)], "doc_id long, text string")
    stats = Q.write_statistics(documents, f"{tmp_path}/stats")
    for labels, score in (([None, None, None], 0.5), ([1, None, 1], 1.0), ([0, 0, None], 0.0)):
        labelled = stats.withColumn("quality", F.element_at(F.array(*[F.lit(x).cast("int") for x in labels]), F.col("doc_id").cast("int")))
        scores = stats.select(Q.learn_rules(labelled, "quality").score()).collect()
        assert [r[0] for r in scores] == pytest.approx([score] * 3)

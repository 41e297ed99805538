"""Quality of texts, scored by short readable rules that are learned from labelled ones.

A text is described by a few statistics, such as the share of capitals or of
words that repeat the one before.  Shallow trees learn on them which texts are
good; every path from a root becomes a rule, a conjunction of comparisons.  A
logistic regression with a lasso penalty then weighs the rules and drops most.
What is left is compiled into one Spark column, so scoring needs no model
files and no Python on the executors::

    table = write_statistics(documents, path)
    rules = learn_rules(table.join(labels, "doc_id"), "quality")
    scored = table.withColumn("score", rules.score())

All steps run on all rows: trees and regression are fitted by Spark, and only
rules and their weights reach the driver.

Defined cases: null texts count as empty, and an empty text has all its
statistics at zero; rows with a null label teach nothing; without labels every
score is 0.5, and with labels of one kind only it is that label.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def text_statistics(text: Column) -> dict[str, Column]:
    """What the rules may ask about a text, by name."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))

    def share(others: str) -> Column:
        """Share of the characters that are left without ``others``."""
        return F.char_length(F.regexp_replace(text, f"[{others}]+", "")) / chars

    return {
        "word_length": F.char_length(text) / words,
        "line_length": F.when(text != "", words / F.regexp_count(text, F.lit(r"[^\n]+\n?"))).otherwise(0.0),
        "capitals": share(r"^\p{Lu}"),
        "digits": share(r"^\p{Nd}"),
        "marks": share(r"^.,;:!?"),
        "exclamations": share("^!?"),
        "symbols": share(r"\p{L}\p{M}\p{Nd}\s.,;:!?'\"()’“”–-"),
        "repeated_words": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)(?=\s++\1(?!\S))")) / words,
    }


def write_statistics(documents: DataFrame, path: str) -> DataFrame:
    """The statistics of ``documents`` (doc_id, text) as a table at ``path``, so that texts are read once."""
    stats = [F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in text_statistics(F.col("text")).items()]
    documents.select("doc_id", *stats).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class Rule:
    """A conjunction of comparisons: ``(statistic, "<=" or ">", bound)``."""

    parts: tuple[tuple[str, str, float], ...]

    def holds(self) -> Column:
        """Whether the rule holds, as 0 or 1."""
        held = F.lit(True)
        for name, sign, bound in self.parts:
            held = held & ((F.col(name) <= bound) if sign == "<=" else (F.col(name) > bound))
        return held.cast("double")

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {bound:.4g}" for name, sign, bound in self.parts)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; their sum gives the log odds of a good text."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of a good text, from the columns of its statistics."""
        odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            odds = odds + rule.holds() * weight
        return 1.0 / (1.0 + F.exp(-odds))


def paths_of_tree(tree: str, names: list[str]) -> set[Rule]:
    """Every path from the root of a printed tree, whole or in part, as a rule."""
    found, open_ = set(), []
    for line in tree.splitlines():
        split = SPLIT.match(line)
        if split:
            depth, feature, sign, bound = len(split[1]), int(split[2]), split[3], float(split[4])
            open_ = [(d, part) for d, part in open_ if d < depth] + [(depth, (names[feature], sign, bound))]
            found.add(Rule(tuple(sorted({part for _, part in open_}))))
    return found


def learn_rules(labelled: DataFrame, label: str, trees: int = 20, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Rules and weights from the statistics and labels (0 or 1) of ``labelled``.

    A greater ``penalty`` leaves fewer rules.
    """
    names = list(text_statistics(F.lit("")))
    known = labelled.where(F.col(label).isNotNull()).select(*names, F.col(label).cast("double").alias("_label"))
    shares = known.agg(F.min("_label"), F.max("_label")).first()
    if shares[0] is None or shares[0] == shares[1]:
        # Log odds of 0 for no labels, else far on the side of the only one.
        return RuleModel({None: 0.0, 0.0: -700.0}.get(shares[0], 700.0), ())
    rows = known.select("_label", array_to_vector(F.array(*names)).alias("_features"), *names).persist()
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", numTrees=trees, maxDepth=depth, maxBins=256, featureSubsetStrategy="onethird", seed=seed
    ).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in paths_of_tree(tree.toDebugString, names)}, key=lambda r: r.parts)
    held = rows.select("_label", array_to_vector(F.array(*[rule.holds() for rule in rules])).alias("_rules"))
    fitted = LogisticRegression(featuresCol="_rules", labelCol="_label", regParam=penalty, elasticNetParam=1.0, maxIter=40, tol=1e-4).fit(held)
    rows.unpersist()
    weighted = zip(rules, fitted.coefficients.toArray().tolist())
    return RuleModel(float(fitted.intercept), tuple((rule, weight) for rule, weight in weighted if weight))

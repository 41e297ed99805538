"""Corpus preparation from raw documents to token ids, one written table per stage.

Every stage takes ``(spark, docs, sf_dir)``, works on all that the stage before
it kept and returns a DataFrame; all but the last return the columns of the
documents table.  ``run`` writes each stage's result as Parquet under the
session's shared folder and reads it again for the next stage, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.llm import byte_bpe, decontamination, language, line_dedup, near_duplicates
from velotale.session import run_dir
from velotale.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null and empty texts, and texts without letters.

    Of documents without an id, those with letters stay.  The model learns from the documents' own labels; without any labels every
    text with letters stays.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    unknown = language.identify(docs, model).where(F.col("lang_pred") == language.UNKNOWN).select(F.col("doc_id").alias("_unknown"))
    spoken = docs["doc_id"].isNotNull() | docs["text"].rlike(r"\p{L}")
    return docs.where(spoken).join(unknown, docs["doc_id"] == unknown["_unknown"], "left_anti")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of three lines that occur earlier, and documents of which nothing is left."""
    left = line_dedup.drop_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.select([F.char_length("text").cast(t).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c, t in docs.dtypes])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as an array; the ids decode to the text again."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(docs, ranks)
    return encoded.select(
        "doc_id",
        "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.decode("decoded", "UTF-8").alias("text"),
    )


STAGES = [
    ("language", known_language),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_of_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``; returns the last stage's table."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

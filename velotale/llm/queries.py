"""Complete jobs over a folder of tables: each takes ``(spark, base)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotale.llm import byte_bpe, decontamination, language, line_dedup, near_duplicates, page_text, personal_data, ranked_search, repeated_text, text_quality, vector_search
from velotale.session import run_dir
from velotale.sources.tables import table_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, base, "documents"), shingle_words=3, max_bits=2)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the number of its words that lie in benchmark passages, and the items they come from."""
    found = decontamination.find_passages(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the runs of three lines that occur earlier in the corpus."""
    documents = _table(spark, base, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents)


def tokenized_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to.

    The vocabulary lies in ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(_table(spark, base, "documents"), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, predicted by a model learned from three quarters of them."""
    documents = _table(spark, base, "documents")
    model = language.learn(documents.where(~_held_out()))
    return language.identify(documents, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def personal_data_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many plain identifiers of each kind every document holds, and the spans of all, disguised ones included."""
    found = personal_data.find_personal_data(_table(spark, base, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("plain"), 256).alias("base_sha256"), joined("found").alias("spans"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """For every fiftieth vector, the five others of highest inner product."""
    vectors = vector_search.quantize(_table(spark, base, "embeddings"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def main_text_of_pages(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return page_text.extract_main_text(_table(spark, base, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def documents_without_repeated_text(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that start earlier in the corpus."""
    left = repeated_text.remove_repeated_text(_table(spark, base, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, with their scores."""
    return ranked_search.search_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"), k=50)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """How good every document's text is, by rules learned from the labels of four fifths of the documents."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    stats = text_quality.write_statistics(_table(spark, base, "documents"), f"{run_dir(spark, 'text_quality')}/statistics")
    labels = _table(spark, base, "labels").select("doc_id", "quality")
    model = text_quality.learn_rules(stats.where(~held_out).join(labels, "doc_id"), "quality")
    scored = stats.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit per hash bit: set when more than half of the
document's word shingles have it set.  Two documents are linked when their
fingerprints differ in few bits, and a group is everything reachable over
links.

Links are found without comparing pairs.  A fingerprint is entered in a table
under every value of the small Hamming ball around it.  Fingerprints that meet
under one key are candidates, and their complete distance is checked.  A
distance of two always has such a meeting point, the fingerprint half-way
between, so no link is missed.  Keys are whole fingerprints and not segments of
them: one key holds at most 65 different fingerprints, while a segment can be
shared by a whole family of near copies, whose members would all be compared.

Documents without an id take part in groups; the smallest id of a group counts
without them, and they are never dropped.  Rows that share an id are one
document in several versions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotale.operators.graphs import component_labels
from velotale.session import ensure_checkpoint_dir

HASH_SEED = 42
BITS = 64

# Shingles turned into bits at a time, which bounds memory for very long texts.
_BLOCK = 1 << 16

# The single-bit changes of a fingerprint, as signed longs.
_FLIPS = [1 << i for i in range(BITS - 1)] + [-(1 << (BITS - 1))]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one text, as an unsigned number.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text of fewer words than a shingle is one shingle; a text
    without words, or null, has fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = hashes[start : start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint of each text as a signed long (same 64 bits)."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            codes = np.fromiter((simhash(t, shingle_words) for t in batch.column(1).to_pylist()), dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, fingerprint long")


def _links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most ``max_bits`` (1 or 2) apart.

    Every key is summed up as a bit mask of the members around it, which Spark
    combines before and after the shuffle in constant space.  Members are then
    linked to one of their number instead of to each other.
    """
    flips = F.lit([0, *_FLIPS])
    # A few bytes per fingerprint become 65 times as many; left to Spark, they would lie in too few tasks.
    spread = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ball = codes.repartition(spread, F.xxhash64("fingerprint")).select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("key"), "flip"
    )
    tables = ball.groupBy("key").agg(F.bit_or("flip").alias("around"), F.max((F.col("flip") == 0).cast("int")).alias("centre"))
    met = tables.where(F.bit_count("around") + F.col("centre") > 1)
    around = F.transform(
        F.filter(F.lit(_FLIPS), lambda flip: F.col("around").bitwiseAND(flip) != 0), lambda flip: F.col("key").bitwiseXOR(flip)
    )
    members = F.when(F.col("centre") == 1, F.concat(F.array("key"), around)).otherwise(around)
    if max_bits == 1:  # only the key itself is one bit from the others
        met = met.where("centre = 1")
    pairs = met.select(members.alias("m")).select(F.get("m", F.lit(0)).alias("a"), F.explode("m").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.where((apart > 0) & (apart <= max_bits))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` of its group (its own
    when it has no near copy).  Texts without words share fingerprint zero and
    are linked like any other; an empty table gives an empty result.  Other
    columns are ignored.  ``max_bits`` may be 0, 1 or 2.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    ensure_checkpoint_dir(documents.sparkSession)
    marked = fingerprints(documents, shingle_words).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    if max_bits:
        labels = component_labels(_links(classes.select("fingerprint"), max_bits))
        grouped = classes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        firsts = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
        classes = grouped.join(firsts, "component").select("fingerprint", "component_id")
    else:
        classes = classes.withColumnRenamed("first_doc", "component_id")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group, the one with the smallest ``doc_id``; columns are unchanged.

    Documents without an id stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept"))
    numbered = documents.join(kept, documents["doc_id"] == kept["_kept"], "left_semi")
    return numbered.unionByName(documents.where(F.col("doc_id").isNull()))

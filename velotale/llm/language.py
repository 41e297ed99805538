"""Language of texts and of the spans inside mixed texts.

Every word gets a score per language from its letter trigrams.  The scripts a
language was seen in narrow the candidates: a Cyrillic word can only be in a
language written in Cyrillic.  The best path through the words then labels
each of them, where a change of language costs a fixed penalty (Viterbi).  The
text's language is the one that covers most of its letters.

The model is a table of trigram scores learned from labelled texts with one
distributed count.  Scores of whole texts are computed with numpy.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts the model is learned from at most, about; chosen by a hash of their id.
SAMPLE_TEXTS = 20_000

# Score a change of language costs, in nats: about three clear words.
SWITCH_PENALTY = 12.0

# Trigrams are hashed into this many counters per language.
TABLE = 1 << 16

UNKNOWN = "und"

# First code points of the ranges of scripts; ranges end where the next one starts.
SCRIPT_STARTS = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
    (0xFF21, "latin"),
    (0xFF5B, "other"),
    (0x20000, "han"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_STARTS))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: whether it is a letter, and its script's number."""
    size = sys.maxunicode + 1
    letters = np.fromiter(map(str.isalpha, map(chr, range(size))), dtype=bool, count=size)
    starts = np.array([c for c, _ in SCRIPT_STARTS])
    numbers = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS], dtype=np.uint8)
    return letters, numbers[np.searchsorted(starts, np.arange(size), side="right") - 1]


class Reader:
    """Turns a text into words with hashed trigrams and scripts."""

    def __init__(self) -> None:
        self.letters, self.scripts = _tables()

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Trigram hashes letter by letter, the first letter of each word, and each word's script.

        A word is a run of letters; its trigrams include its edges.  Emoji are
        no letters.
        """
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        letter = self.letters[codes]
        places = np.flatnonzero(letter)
        if not len(places):
            return places, places, places
        padded = np.concatenate(([0], np.where(letter, codes, 0), [0])).astype(np.uint32)
        mixed = padded[places] * np.uint32(0x9E3779B1) ^ padded[places + 1] * np.uint32(0x85EBCA6B) ^ padded[places + 2] * np.uint32(0xC2B2AE35)
        starts = np.flatnonzero(np.diff(places, prepend=-2) > 1)
        return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(TABLE), starts, self.scripts[codes[places[starts]]]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the log-probability of each trigram in them and the scripts they use."""

    languages: tuple[str, ...]
    scores: np.ndarray  # TABLE x languages
    scripts: np.ndarray  # scripts x languages, the score of a script the language is not written in


def _usable(lang: Column) -> Column:
    return lang.isNotNull() & (F.trim(lang) != "")


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn a model from ``labelled`` (doc_id, text, lang).

    About ``sample_texts`` texts are used, chosen by a hash of ``doc_id``, all
    if there are fewer; rows without text or language teach nothing.  Only
    counts reach the driver: one row per language and trigram of a table of
    fixed size.
    """
    rows = labelled.where(_usable(F.col("lang")) & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    total = rows.select("doc_id").count()
    if total > sample_texts:
        parts = 1 << 30
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < int(parts * sample_texts / total))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen, scripts = Reader(), {}, {}
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                grams, _, kinds = reader.read(text.as_py())
                lang = lang.as_py()
                seen.setdefault(lang, np.zeros(TABLE, np.int64))
                scripts.setdefault(lang, np.zeros(len(SCRIPTS), np.int64))
                seen[lang] += np.bincount(grams, minlength=TABLE)
                scripts[lang] += np.bincount(kinds, minlength=len(SCRIPTS))
        for lang, counts in seen.items():
            both = np.concatenate((counts, scripts[lang]))
            used = np.flatnonzero(both)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(both[used], pa.int64())],
                ["lang", "slot", "n"],
            )

    counted = rows.select("lang", "text").mapInArrow(count, "lang string, slot int, n long")
    table = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    counts = np.zeros((TABLE + len(SCRIPTS), len(languages)))
    counts[table["slot"].to_numpy(), np.searchsorted(languages, table["lang"].to_numpy(dtype=str)) if languages else []] = table["n"]
    grams, scripts = counts[:TABLE] + 0.5, counts[TABLE:]
    share = scripts / np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=0)).astype(np.float32),
        np.where(share >= 0.001, 0.0, -50.0).astype(np.float32),
    )


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word on the path of highest score, where each change costs ``penalty``.

    Most texts are in one language.  Staying in the best one is optimal when
    no stretch of words gains more than one change in any other language,
    which sums over the whole text can tell; only other texts are walked
    word by word.
    """
    n, k = scores.shape
    home = int(scores.sum(axis=0).argmax())
    gains = np.concatenate((np.zeros((1, k)), np.cumsum(scores - scores[:, home : home + 1], axis=0, dtype=np.float64)))
    if (gains - np.minimum.accumulate(gains, axis=0)).max() <= penalty:
        return np.full(n, home)
    total = [0.0] * k
    entered: list[list[int] | None] = []  # per word, the label before it for each label; None where nothing changed
    top = 0
    for row in scores.tolist():
        floor = total[top] - penalty
        came = None
        for i in range(k):
            if total[i] < floor:
                total[i] = floor
                came = came or list(range(k))
                came[i] = top
            total[i] += row[i]
        entered.append(came)
        top = total.index(max(total))
    path = np.empty(n, dtype=np.int64)
    for i in range(n - 1, -1, -1):
        path[i] = top
        if entered[i]:
            top = entered[i][top]
    return path


def label(text: str | None, reader: Reader, model: LanguageModel, penalty: float) -> tuple[str, float, list[dict]]:
    """Language, score and spans of one text; see :func:`identify`."""
    grams, starts, kinds = reader.read(text) if text and model.languages else ((), (), ())
    if not len(grams):
        return UNKNOWN, 0.0, []
    per_word = np.add.reduceat(model.scores[grams], starts, axis=0) + model.scripts[kinds]
    path = best_path(per_word, penalty)
    letters = np.diff(starts, append=len(grams))
    covered = np.bincount(path, weights=letters, minlength=len(model.languages))
    best = int(covered.argmax())
    changes = np.flatnonzero(np.diff(path, prepend=-1))
    spans = [
        {"lang": model.languages[path[a]], "first_word": int(a), "n_words": int(b - a)}
        for a, b in zip(changes, np.append(changes[1:], len(path)))
    ]
    # How sure the choice is: the chance of the language against the next best, for an average word of its spans.
    own = per_word[path == best].mean(axis=0, dtype=np.float64)
    chance = 1.0 / np.exp(np.minimum(own - own[best], 0.0)).sum()
    return model.languages[best], float(chance * covered[best] / covered.sum()), spans


def identify(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The language of every ``text`` of ``documents`` (doc_id, text).

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1: the share of letters
    in that language times how clear it is) and ``spans``, the stretches of
    words in one language in order, with their first word and length.  A text
    that is null, empty or without letters is ``und`` with score 0 and no
    spans.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
        for batch in rows:
            found = [label(text.as_py(), reader, shared.value, penalty) for text in batch.column(1)]
            langs, scores, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, span)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>"
    )

"""Byte-level BPE: encode texts to token ids and back.

A text is cut into pre-tokens by a split pattern and each pre-token is merged
on its own, always the pair of lowest rank first and the leftmost of equals.
The next pair comes from a queue with one bucket per merge rank and a
two-level bitmap over the buckets: finding the first set bit gives the lowest
rank, so a pre-token of any length costs time in proportion to its merges.

The vocabulary is a rank file: one token per line, base64 and rank.  It is
read where the job is started and sent to the tasks, so executors need no
copy of the file.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words, and pre-tokens, whose ids a worker remembers at most, the first it meets (about 200 bytes each).
REMEMBERED = 1_000_000
# Longer ones, such as encoded blobs, hardly ever come again.
REMEMBERED_LENGTH = 64

# Ranks per word of the queue's bitmap, as a power of two.
_WORD_BITS = 8
_WORD_MASK = (1 << _WORD_BITS) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.tokens = dict(zip(ranks.values(), ranks))
        self.bits = [0] * ((max(ranks.values(), default=0) >> _WORD_BITS) + 1)
        self.words: dict[str, bytes | None] = {}
        self.pieces: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The token ids of one pre-token."""
        rank_of = self.ranks.get
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        # The queue: bits[w] has one bit for each rank of word w whose bucket holds positions, top one bit for each such word.
        top, bits, buckets = 0, self.bits, {}
        # The parts, as a linked list: part i covers piece[i:after[i]]; waiting[i] is the rank of its pair with the next part.
        size = len(piece)
        after = list(range(1, size + 2))
        before = list(range(-1, size))
        waiting = [-1] * (size + 1)
        changed = range(size - 1)
        while True:
            for i in changed:
                follower = after[i]
                rank = rank_of(piece[i : after[follower]], -1) if follower < size else -1
                waiting[i] = rank
                if rank >= 0:
                    bucket = buckets.get(rank)
                    if bucket:
                        heappush(bucket, i)
                    else:
                        buckets[rank] = [i]
                        word = rank >> _WORD_BITS
                        bits[word] |= 1 << (rank & _WORD_MASK)
                        top |= 1 << word
            while top:
                word = (top & -top).bit_length() - 1
                found = bits[word]
                rank = (word << _WORD_BITS) + (found & -found).bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket)
                if not bucket:
                    found = bits[word] = found & (found - 1)
                    if not found:
                        top &= top - 1
                if waiting[i] == rank:
                    break  # other entries are stale: one of their parts has been merged since
            else:
                break
            gone = after[i]
            follower = after[i] = after[gone]
            waiting[gone] = -1
            before[follower] = i
            changed = (i, before[i]) if i else (i,)
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def _pieces(self, text: str) -> bytes:
        """Packed ids of a text of few pre-tokens."""
        out = []
        for piece in self.pattern.findall(text):
            packed = self.pieces.get(piece)
            if packed is None:
                packed = np.array(self.merge(piece.encode("utf-8", "replace")), dtype="<u4").tobytes()
                if len(self.pieces) < REMEMBERED and len(piece) <= REMEMBERED_LENGTH:
                    self.pieces[piece] = packed
            out.append(packed)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as little-endian unsigned 32-bit numbers.

        The pattern never joins a space to what stands before it unless that
        is white space too.  So a text can be cut before its spaces, and whole
        words with their punctuation be remembered; a text with runs of white
        space around a space is split as a whole.
        """
        first, *rest = text.split(" ")
        if not rest:
            return self._pieces(text)
        last = rest.pop()
        known = self.words
        packed = list(map(known.get, rest))
        if None in packed or first[-1:].isspace():
            if first[-1:].isspace():
                return self._pieces(text)
            for i, word in enumerate(rest):
                if packed[i] is None:
                    if not word or word[-1].isspace():
                        return self._pieces(text)
                    packed[i] = self._pieces(" " + word)
                    if len(known) < REMEMBERED and len(word) <= REMEMBERED_LENGTH:
                        known[word] = packed[i]
        return b"".join((self._pieces(first), *packed, self._pieces(" " + last)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Token ids of every ``text``, and the bytes they decode to.

    Returns ``doc_id``, ``token_ids`` (binary: little-endian unsigned 32-bit
    ids) and ``decoded`` (binary).  Special tokens are not looked for: their
    strings are ordinary text.  Null and empty texts have no ids.  Other
    columns are ignored; repeated rows are encoded like any other.
    """
    # A worker keeps the broadcast coder, and so the words it remembers, from one task to the next.
    coder = documents.sparkSession.sparkContext.broadcast(ByteBpe(ranks, pattern))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder.value
        for batch in rows:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = [bpe.encode(text.as_py() or "") for text in part.column(1)]
                decoded = [bpe.decode(packed) for packed in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "token_ids", "decoded"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, "doc_id long, token_ids binary, decoded binary"
    )

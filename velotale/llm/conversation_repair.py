"""Repair of chats whose turns are missing, empty, repeated, cut off or given to the wrong speaker.

A repaired chat is empty, or holds pairs of a user and an assistant turn, with
one system turn before them at most.  Every turn is kept, given to the speaker
whose turn it is, or deleted, and empty turns may be inserted; the cheapest
way is taken (see :data:`PRICES`), and of equally cheap ones that whose edits,
written as letters, come first in ASCII order.

A Viterbi pass reads the turns once, in order.  It holds one survivor per
state: the best edits so far that end with no turn yet, a system turn, a user
turn or an assistant turn.  The survivors' edits form a tree whose nodes count
their holders.  As soon as all survivors descend from one edit, everything up
to it is final and leaves the task, so memory follows the stretch that is
still open, not the length of the chat.  Ties are settled by the whole open
stretch: survivors carry their rank in the order of their edits, so two are
compared without reading them again.

Defined cases: null roles and texts count as one space; turns are read by
number, nulls first, then by role and text; a null ``conv_id`` is a chat like
any other; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICES = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# What a truncated turn costs beyond its edit, unless it is deleted.
TRUNCATED_PRICE = 1

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\f\r"

# States are the initial of the last turn; START holds no turn yet.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT_SPEAKER = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
LEGAL_PAIRS = ("su", "ua", "au")

# Open edits at which a pass first looks for a common ancestor, and rows of one result batch.
LOOK_AFTER = 64
BATCH_ROWS = 1024

EDIT_COLUMNS = "place long, edit string, fault string, cost long, turn long, old_role string, role string, text string"


class _Edit:
    """One edit and the edits before it; ``holders`` counts the edits and survivors that build on it."""

    __slots__ = ("before", "kind", "holders")

    def __init__(self, before: "_Edit | None", kind: str):
        self.before, self.kind, self.holders = before, kind, 0
        if before is not None:
            before.holders += 1


class ViterbiPass:
    """Cheapest edits of one chat, given out as soon as no later turn can change them."""

    def __init__(self) -> None:
        root = _Edit(None, "")
        root.holders = 1
        # state -> (cost, rank of the edits up to the last turn, inserts since then, last edit)
        self.survivors: dict[str, tuple[int, int, str, _Edit]] = {START: (0, 0, "", root)}
        self.open = 0
        self.look_at = LOOK_AFTER
        self._insert()

    def _insert(self) -> None:
        """Let survivors reach other states by inserted turns."""
        for target, sources in ((USER, (START, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            for source in sources:
                if source not in self.survivors:
                    continue
                cost, rank, inserts, edit = self.survivors[source]
                offer = (cost + PRICES[INSERT], rank, inserts + INSERT)
                held = self.survivors.get(target)
                if held is None or offer < held[:3]:
                    self._hold(target, offer, _Edit(edit, INSERT))

    def _hold(self, state: str, key: tuple[int, int, str], edit: _Edit) -> None:
        held = self.survivors.get(state)
        edit.holders += 1
        self.survivors[state] = (*key, edit)
        if held is not None:
            self._release(held[3])

    @staticmethod
    def _release(edit: _Edit | None) -> None:
        while edit is not None:
            edit.holders -= 1
            if edit.holders:
                return
            edit = edit.before

    def turn(self, initial: str, fault: str | None) -> list[str]:
        """Take the next turn; return the edits that are final now."""
        must_go = fault in (BLANK, DUPLICATE)
        extra = TRUNCATED_PRICE if fault == TRUNCATED else 0
        best: dict[str, tuple[int, int, str, _Edit, str]] = {}
        for state, (cost, rank, inserts, edit) in self.survivors.items():
            options = [(state, DELETE, 0)]
            if not must_go:
                options.append((NEXT_SPEAKER[state][0], REROLE, extra))
                if (state, initial) in FOLLOWS:
                    options.append((FOLLOWS[state, initial], KEEP, extra))
            for target, kind, more in options:
                offer = (cost + PRICES[kind] + more, rank, inserts + kind)
                if target not in best or offer < best[target][:3]:
                    best[target] = (*offer, edit, kind)
        # Edits up to a turn never begin one another, so their order stays whatever follows.
        ranks = {edits: i for i, edits in enumerate(sorted({b[1:3] for b in best.values()}))}
        before = [s[3] for s in self.survivors.values()]
        self.survivors = {}
        for state, (cost, rank, edits, edit, kind) in best.items():
            self._hold(state, (cost, ranks[rank, edits], ""), _Edit(edit, kind))
        for edit in before:
            self._release(edit)
        self._insert()
        self._drop_hopeless()
        self.open += 1
        return self._settled() if self.open >= self.look_at else []

    def _drop_hopeless(self) -> None:
        """Drop survivors that lose to the one after an assistant turn whatever follows.

        That one can take every turn that follows a system turn.  It can also do
        without the system turn that a chat may begin with, for one deletion.
        """
        best = self.survivors[ASSISTANT]
        for state, lost in ((SYSTEM, lambda s: best[:3] < s[:3]), (START, lambda s: best[0] + PRICES[DELETE] < s[0])):
            if state in self.survivors and lost(self.survivors[state]):
                self._release(self.survivors.pop(state)[3])

    def _edits(self, edit: _Edit) -> list[_Edit]:
        """The open edits up to ``edit``, in order, from the last one that was given out."""
        chain = []
        while edit is not None:
            chain.append(edit)
            edit = edit.before
        return chain[::-1]

    def _settled(self) -> list[str]:
        chain = self._edits(next(iter(self.survivors.values()))[3])
        shared = 0
        while shared < len(chain) - 1 and chain[shared].holders == 1:
            shared += 1
        chain[shared].before = None
        self.open = len(chain) - shared
        self.look_at = max(LOOK_AFTER, 2 * self.open)
        # The first edit of the chain was given out before.
        return [e.kind for e in chain[1 : shared + 1]]

    def finish(self) -> list[str]:
        """The remaining edits of the cheapest complete repair."""
        ends = [self.survivors[s] for s in (START, ASSISTANT) if s in self.survivors]
        return [e.kind for e in self._edits(min(ends, key=lambda s: s[:3])[3])[1:]]


def _repair(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of consecutive chats; ``turns`` yields conv_id, turn, role, text and fault."""
    chat, viterbi, waiting, state, place = None, None, deque(), START, 0

    def apply(edits: list[str]) -> Iterator[tuple]:
        nonlocal state, place
        for kind in edits:
            place += 1
            turn, role, text, fault = (None, None, "", None) if kind == INSERT else waiting.popleft()
            cost = PRICES[kind] + (TRUNCATED_PRICE if fault == TRUNCATED and kind != DELETE else 0)
            new_role = None if kind == DELETE else role if kind == KEEP else NEXT_SPEAKER[state]
            if new_role is not None:
                state = new_role[0]
            yield (*chat, place, kind, fault, cost, turn, role, new_role, text)

    for conv_id, turn, role, text, fault in turns:
        if viterbi is None or (conv_id,) != chat:
            if viterbi is not None:
                yield from apply(viterbi.finish())
            chat, viterbi, state, place = (conv_id,), ViterbiPass(), START, 0
        waiting.append((turn, role, text, fault))
        yield from apply(viterbi.turn(role[:1], fault))
    if viterbi is not None:
        yield from apply(viterbi.finish())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _stream(df: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """``df`` with ``step`` applied to the rows of every partition in turn; conv_id keeps its type."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    declared = StructType([df.schema["conv_id"], *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(declared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(step(_rows(batches)), arrow)

    return df.mapInArrow(run, declared)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every chat of ``turns`` (conv_id, turn, role, text), one row each.

    Columns: conv_id, ``place`` (from 1, in order), ``edit`` (one letter),
    ``fault`` of the turn (its first: blank, duplicate or truncated), ``cost``,
    ``turn`` and ``old_role`` (null for inserted turns), ``role`` (null for
    deleted ones) and ``text``.  Rows with a role are the repaired chat.  A
    chat's rows lie together and in order in one partition.
    """
    texts = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    # Equal texts have equal digests; the window needs no other shuffle.
    earlier = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    seen = texts.withColumn("_again", F.row_number().over(earlier) > 1)
    ending = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(ending == "", BLANK)
        .when(F.col("_again"), DUPLICATE)
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    ordered = seen.sortWithinPartitions("conv_id", "turn", "role", "text", "_again")
    return _stream(ordered.select("conv_id", "turn", "role", "text", fault.alias("fault")), _repair, EDIT_COLUMNS)


SUMMARY_COLUMNS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class _Summary:
    """Running figures of one chat."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.last = self.speaker = None
        self.numbers = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.glue = hashlib.sha256(), b""

    def add(self, place, edit, fault, cost, turn, old_role, role, text) -> None:
        self.cost += cost
        self.audit.append(edit)
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if edit != INSERT:
            if self.speaker is not None and self.speaker + old_role[:1] not in LEGAL_PAIRS:
                self.illegal += 1
            self.speaker = old_role[:1]
        if role is not None:
            self.digest.update(self.glue + f"{role}:{text}".encode())
            self.glue = b"\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _summaries(edits: Iterator[tuple]) -> Iterator[tuple]:
    chat, summary = None, None
    for conv_id, *edit in edits:
        if summary is None or conv_id != chat:
            if summary is not None:
                yield (chat, *summary.row())
            chat, summary = conv_id, _Summary()
        summary.add(*edit)
    if summary is not None:
        yield (chat, *summary.row())


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per chat of :func:`repair_conversations`, straight from its result.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours that
    may not follow each other before the repair; ``audit`` holds the edits'
    letters and ``repaired_sha256`` the digest of the repaired chat, one
    ``role:text`` after another with line feeds between them.
    """
    return _stream(edits, _summaries, SUMMARY_COLUMNS)

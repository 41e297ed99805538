"""Chat repair against an exhaustive search over all edits of short chats.

All turns here are made up for the test.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from velotale.llm import conversation_repair as C

SPACE = " \t\n\x0b\f\r"
ORDER = re.compile(r"(s?(ua)+)?")


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        ending = text.rstrip(SPACE)
        if not ending:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append(None if ending[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, letters and repaired turns of the best of all edits."""
    options = []
    for (role, text), fault in zip(turns, faults_of(turns)):
        extra = int(fault == "truncated")
        found = [("D", 3, None)]
        if fault not in ("blank", "duplicate"):
            found += [("K", extra, (role, text)), ("R", 2 + extra, ("user", text)), ("R", 2 + extra, ("assistant", text))]
        options.append(found)
    empty = [("I", 2, ("user", "")), ("I", 2, ("assistant", ""))]
    inserts = [(), *((a,) for a in empty), *itertools.product(empty, repeat=2)]
    best = None
    for edits in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            script = [*added[0]]
            for edit, more in zip(edits, added[1:]):
                script += [edit, *more]
            cost = sum(e[1] for e in script)
            if best and cost > best[0]:
                continue
            kept = [e[2] for e in script if e[2]]
            if ORDER.fullmatch("".join(role[:1] or "?" for role, _ in kept)):
                found = (cost, "".join(e[0] for e in script), kept)
                best = min(best, found, key=lambda b: b[:2]) if best else found
    return best


def chats(n, length, seed):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why", "  ", "", "Go on.\n", "Mm, "]
    roles = ["user", "assistant", "system", "tool", " "]
    return [[(rng.choices(roles, (6, 5, 2, 1, 1))[0], rng.choice(texts)) for _ in range(rng.randint(1, length))] for _ in range(n)]


def frame(spark, made):
    rows = [(i, t, role, text, "x") for i, chat in enumerate(made) for t, (role, text) in enumerate(chat)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")


def test_equals_search_over_all_edits(spark):
    made = chats(120, 3, 5) + [[("user", "Hi.")] * 2, [("system", "Be kind.")], [("assistant", "Yes."), ("user", "No."), ("system", "Hm.")]]
    got = {r.conv_id: r for r in C.summarize_repairs(C.repair_conversations(frame(spark, made))).collect()}
    for i, chat in enumerate(made):
        cost, audit, kept = cheapest(chat)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert (got[i].cost, got[i].audit, got[i].repaired_sha256) == (cost, audit, digest), chat
        faults = faults_of(chat)
        assert (got[i].blank, got[i].duplicate, got[i].truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))


def whole_table(initials, faults):
    """The same cheapest edits from a table of all states, with the letters written out."""
    held = {"": (0, "")}

    def inserted():
        for target, sources in (("u", ("", "s", "a")), ("a", "u")):
            for source in sources:
                if source in held:
                    cost, edits = held[source]
                    held[target] = min(held.get(target, (cost + 2, edits + "I")), (cost + 2, edits + "I"))

    inserted()
    for initial, fault in zip(initials, faults):
        new = {}
        for state, (cost, edits) in held.items():
            offers = [(state, cost + 3, "D")]
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                offers.append(("a" if state == "u" else "u", cost + 2 + extra, "R"))
                if (state, initial) in (("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                    offers.append((initial, cost + extra, "K"))
            for target, price, kind in offers:
                new[target] = min(new.get(target, (price, edits + kind)), (price, edits + kind))
        held = new
        inserted()
    return min(held[s] for s in ("", "a") if s in held)


@pytest.mark.parametrize("roles", ["uuuuua", "ua", "sua", "a", "uaau"])
def test_long_chats_and_open_stretches(roles):
    rng = random.Random(roles)
    initials = [rng.choice(roles) for _ in range(3000)]
    faults = [rng.choice([None] * 12 + ["blank", "truncated", "duplicate"]) for _ in initials]
    viterbi, edits, widest = C.ViterbiPass(), [], 0
    for initial, fault in zip(initials, faults):
        edits += viterbi.turn(initial, fault)
        widest = max(widest, viterbi.open)
    edits += viterbi.finish()
    assert "".join(edits) == whole_table(initials, faults)[1]
    if roles == "ua":
        assert widest < 1000


def test_ordered_chat_leaves_at_once():
    viterbi, widest = C.ViterbiPass(), 0
    for i in range(50_000):
        viterbi.turn("ua"[i % 2], None)
        widest = max(widest, viterbi.open)
    assert widest <= C.LOOK_AFTER


def test_odd_rows(spark):
    rows = [
        (None, 1, "user", "Hi."),
        (None, 2, "assistant", "Hello."),
        (1, None, "user", "First."),
        (1, 4, "assistant", "Last."),
        (1, 4, "assistant", "Last."),
        (2, 7, None, None),
        (3, 1, "user", "word " * 300_000 + "."),
        (3, 9, None, "Answer."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in C.summarize_repairs(C.repair_conversations(turns)).collect()}
    assert (got[None].audit, got[None].gaps) == ("KK", 0)
    assert (got[1].audit, got[1].duplicate, got[1].gaps, got[1].illegal) == ("KKD", 1, 0, 1)
    assert (got[2].audit, got[2].blank, got[2].cost) == ("D", 1, 3)
    assert got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (got[3].audit, got[3].gaps, got[3].cost) == ("KR", 7, 2)
    assert C.summarize_repairs(C.repair_conversations(turns.limit(0))).count() == 0

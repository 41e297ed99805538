"""The order of tool calls against a plain search; all calls are made up for the test."""

from __future__ import annotations

import random

from velotale.llm import tool_calls


def plain_steps(needs):
    steps, found = {}, True
    while found:
        found = {c: 1 + max((steps[n] for n in ns), default=-1) for c, ns in needs.items() if c not in steps and all(n in steps for n in ns)}
        steps |= found
    return {c: steps.get(c) for c in needs}


def test_order_equals_plain_search(spark):
    rng = random.Random(2)
    chats = {
        1: {i: {i - 1} if i else set() for i in range(500)},  # every call needs the one before
        2: {i: {j for j in (i - 1, i - 2) if j >= 0} for i in range(12)},
        3: {0: {2}, 1: {0}, 2: {1}, 3: {2}, 4: {4}, 5: set(), 6: {5, 3}, 7: {5}},  # circles, and calls that wait for them
    }
    for chat in range(4, 40):
        size = rng.randint(1, 12)
        chats[chat] = {i: {rng.randrange(size) if rng.random() < 0.05 else rng.randrange(i) for _ in range(rng.randint(0, 3)) if i} for i in range(size)}
    rows = [(chat, str(c), [str(n) for n in ns] + [None, "gone"]) for chat, needs in chats.items() for c, ns in needs.items()]
    got = tool_calls.order_calls(spark.createDataFrame(rows, "conv_id long, call_id string, needs array<string>")).collect()
    want = {(chat, str(c)): step for chat, needs in chats.items() for c, step in plain_steps(needs).items()}
    assert len(got) == len(want) and {(r.conv_id, r.call_id): r.step for r in got} == want
    assert want[1, "499"] == 499 and want[3, "6"] is None

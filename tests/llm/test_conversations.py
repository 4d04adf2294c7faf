"""Conversation repair against trying all edits. The chats are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from filing_triage.llm import conversation_repair as C

SCHEMA = "conv_id long, turn long, role string, text string, digest string, part string"
_FITS = re.compile(r"(s?(ua)+)?")


def _best(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The cheapest edits of rows (role, must go, cut off), the first in ASCII order, from trying all.

    Two inserted messages never pay: deleting the rows around them costs less.
    """
    found = []
    inserts = [(), *itertools.product(range(len(rows) + 1), "ua")]
    for choice in itertools.product("KuaD", repeat=len(rows)):
        if any(must_go and c != "D" for c, (_, must_go, _) in zip(choice, rows)):
            continue
        cost = sum({"K": 0, "D": 2}.get(c, 1) + (5 if cut_off and c != "D" else 0)
                   for c, (_, _, cut_off) in zip(choice, rows))
        edits = [(c, "") if c == "D" else (c, role[:1]) if c == "K" else ("R", c)
                 for c, (role, _, _) in zip(choice, rows)]
        for insert in inserts:
            new = edits[:insert[0]] + [("I", insert[1])] + edits[insert[0]:] if insert else edits
            if _FITS.fullmatch("".join(initial for _, initial in new)):
                found.append((cost + (5 if insert else 0), "".join(letter for letter, _ in new)))
    return min(found)


@pytest.mark.parametrize("settle", [1, 2, 4096])
def test_edits_match_trying_all(monkeypatch, settle):
    monkeypatch.setattr(C, "SETTLE_ROWS", settle)
    chance = random.Random(settle)
    for _ in range(250):
        rows = [(chance.choice(["user", "user", "assistant", "assistant", "system", "tool", " "]),
                 chance.random() < 0.1, chance.random() < 0.15) for _ in range(chance.randint(0, 6))]
        repair = C.Repair()
        for row in rows:
            repair.read(*row)
        assert repair.end() == _best(rows), rows


def test_audits_compare_like_strings(monkeypatch):
    monkeypatch.setattr(C, "_PRIME", 5)  # so that hashes collide
    chance = random.Random(2)
    nodes = [(C.Node(), "")]
    for _ in range(600):
        node, text = chance.choice(nodes[-40:])
        letter = chance.choice("DIKR")
        nodes.append((C.Node(node, letter), text + letter))
    for a, b in zip(chance.choices(nodes, k=4000), chance.choices(nodes, k=4000)):
        assert C.less(a[0], b[0]) == (a[1] < b[1])


def test_a_long_run_of_one_role(monkeypatch):
    monkeypatch.setattr(C, "SETTLE_ROWS", 64)
    repair = C.Repair()
    for _ in range(5001):
        repair.read("user", False, False)
    cost, audit = repair.end()
    assert cost == 2502 and audit == "D" + "KR" * 2500


CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello there."), (2, "assistant", "Hi!")],
    2: [(0, "user", "One."), (1, "user", "One."), (3, "assistant", "Two"), (4, "assistant", "Three. ")],
    3: [(5, None, "Four."), (None, "assistant", None)],
    4: [(0, "assistant", "x" * 100_000 + "."), (7, "user", "Why?"), (7, "user", "Why?"), (8, "assistant", "So.")],
    5: [(0, "", "Empty role."), (1, "user", "Yes.")],
}
WANT = {
    1: (0, 0, 0, 0, 0, 0, "KKK", ["system:Be kind.", "user:Hello there.", "assistant:Hi!"]),
    2: (1, 0, 1, 1, 2, 4, "KDDK", ["user:One.", "assistant:Three. "]),
    3: (0, 1, 0, 0, 1, 4, "DD", []),
    4: (6, 0, 1, 0, 1, 4, "DKDK", ["user:Why?", "assistant:So."]),
    5: (0, 0, 0, 0, 1, 2, "RR", ["user:Empty role.", "assistant:Yes."]),
}


def test_faults_and_repaired_texts(spark):
    rows = [(i, *row, "x", "x") for i, chat in CHATS.items() for row in chat]
    random.Random(1).shuffle(rows)
    got = C.repair_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {i: (*w[:-1], hashlib.sha256("\n".join(w[-1]).encode()).hexdigest()) for i, w in WANT.items()}
    assert {r.conv_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_no_conversations(spark):
    assert C.repair_digests(spark.createDataFrame([], SCHEMA)).collect() == []

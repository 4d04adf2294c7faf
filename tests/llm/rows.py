"""Small tables of documents, made up for the tests, and brute-force results."""

from __future__ import annotations

import collections
import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: The columns besides those of the table have names that the jobs use inside.
SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string, grp string, doc string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, rows):
    """Rows are (doc_id, text) or (doc_id, text, lang, source)."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "web", "x", "x", "x", "x")
            for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_texts(seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, NULLs, empty, very short and one very long text."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdeéß", k=chance.randint(1, 7))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return chance.choices(words, k=n)

    base, passage = prose(120), prose(45)
    rows: list[tuple[int | None, str | None]] = [(1, " ".join(base)), (2, " ".join(base)), (90, None), (91, ""),
                                                 (92, " \n\t "), (93, "One"), (94, "one"), (95, "one two"),
                                                 (96, "x" * 300), (97, "y" * 20 + "x" * 300), (None, " ".join(base)),
                                                 (None, None)]
    for i in range(3, 40):
        near = list(base)
        for at in chance.sample(range(120), i // 6):
            near[at] = "changed" + str(i)
        rows.append((i, " ".join(near)))
    for i in range(40, 70):
        rows.append((i, "\n".join([" ".join(prose(30)), " ".join(passage), " ".join(prose(i))])))
    rows.append((70, " ".join(prose(60_000))))
    rows.append((71, " ".join(passage * 3)))
    chance.shuffle(rows)
    return rows


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = SPACED.findall(lower(text))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def near_groups(rows) -> dict[int, int]:
    """The smallest id of each document's group, from comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and sets[i] and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return group


def without_bytes(rows) -> dict[int, bytes]:
    texts = sorted((i, (t or "").encode()) for i, t in rows if i is not None)
    first: dict[bytes, int] = {}
    for i, t in texts:
        for at in range(len(t) - 49):
            first.setdefault(t[at:at + 50], i)
    kept = {}
    for i, t in texts:
        gone = bytearray(len(t))
        for at in range(len(t) - 49):
            if first[t[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept[i] = bytes(b for b, g in zip(t, gone) if not g)
    return kept


def without_words(rows) -> dict[int, str]:
    seen, kept = set(), {}
    for i, t in sorted((i, t or "") for i, t in rows if i is not None):
        words = SPACED.findall(t)
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            edge = tuple(words[at:at + 20])
            if edge in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(edge)
        kept[i] = " ".join(w for w, g in zip(words, gone) if not g)
    return kept


def benchmark_hits(rows, items) -> dict[int, tuple[int, list[str]]]:
    windows = collections.defaultdict(set)
    for item, text in items:
        words = ALNUM.findall(lower(text))
        n = min(10, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[at:at + n])] |= set() if item is None else {str(item)}
    found = {}
    for i, text in rows:
        words, hit, ids = ALNUM.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(words) - n + 1):
                if (found_in := windows.get(tuple(words[at:at + n]))) is not None:
                    hit.update(range(at, at + n))
                    ids |= found_in
        found[i] = (len(hit), sorted(ids))
    return found

"""Periodic runs against a search of every period at every place."""

import random
import re
from hashlib import sha256

from orderpulse.llm.jobs import repeated_stretches
from orderpulse.llm.periodic_runs import periodic_runs
from tests.llm.builders import ODD_TEXTS, documents, prose


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(least, 2 * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    """Made-up texts of few words, so that runs overlap and lie within each other, and of many."""
    rng = random.Random(4)
    out = list(ODD_TEXTS)
    for n_words in (1, 2, 3, 4):
        out += [" ".join(rng.choice("abcd"[:n_words]) for _ in range(rng.randrange(90))) for _ in range(40)]
    for n in (5, 40, 400):
        part = prose(n, n)
        out += [part, f"{part} {part} {part}", f"{prose(1, 30)}\n{part}\t{part} {part[: len(part) // 2]}"]
    return out + [prose(9, 50), prose(9, 50), "again " * 30_000]


def test_runs_equal_search_of_all_periods(spark):
    for least in (3, 12):
        held = texts()[:-1] if least == 3 else texts()
        for row in periodic_runs(documents(spark, held), least=least).collect():
            words = words_of(held[row.doc_id])
            if len(words) == 30_000:
                assert [tuple(r) for r in row.runs] == [(0, 30_000, 1)] and row.collapsed == "again"
                continue
            runs = plain_runs(words, least)
            assert [tuple(r) for r in row.runs] == runs
            assert row.collapsed == plain_collapsed(words, runs)


def test_digests_and_longest_run(spark):
    held = texts()[:-1]
    rows = repeated_stretches(documents(spark, held)).collect()
    assert len(rows) == len(held)
    for row in rows:
        words = words_of(held[row.doc_id])
        runs = plain_runs(words, 12)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(row)[1:] == (
            len(runs), *best, best[0] if best[0] is None else 1000 * best[1] // best[2],
            sha256(listed.encode()).hexdigest(), sha256(plain_collapsed(words, runs).encode()).hexdigest(),
        )


def test_no_documents(spark):
    assert periodic_runs(documents(spark, [])).count() == 0

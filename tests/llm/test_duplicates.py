"""Near copies, benchmark passages and quality rules against brute force."""

import random
import re
from itertools import combinations

import pytest

from orderpulse.llm.contamination import find_benchmark_passages, remove_contaminated
from orderpulse.llm.near_duplicates import connected, near_duplicate_classes, remove_near_duplicates
from orderpulse.llm.quality_rules import apply_quality_rules, keep_good_documents

from .builders import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def changed(text, *places):
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


def test_near_copies_form_classes(spark):
    base = [prose(i, 120) for i in range(6)]
    texts = [*base, changed(base[0], 50), changed(base[1], 10, 90), base[2].upper(), base[3] + " end", *ODD_TEXTS]
    texts += [" ".join(base[4].split()[60:] + base[4].split()[:60]), changed(base[5], *range(0, 120, 6))]
    found = dict(near_duplicate_classes(documents(spark, texts)).collect())
    assert len(found) == len(texts)
    expected = {i: i for i in range(len(texts))} | {6: 0, 7: 1, 8: 2, 9: 3, 11: 10, 12: 10}
    assert found == expected


def test_long_chains_and_large_groups(spark):
    """Neighbours are near copies, the ends are not; beside them many copies of one text."""
    chain = [prose(1, 200)]
    for i in range(24):
        chain.append(changed(chain[-1], 8 * i))
    copies = [changed(prose(2, 150), i % 150) for i in range(400)]
    found = dict(near_duplicate_classes(documents(spark, chain + copies)).collect())
    assert {found[i] for i in range(25)} == {0} and {found[i] for i in range(25, 425)} == {25}


def brute_force_classes(texts):
    def runs(text):
        words, seen, out = text.split(), {}, set()
        for at in range(len(words) - 4):
            run = tuple(words[at : at + 5])
            seen[run] = seen.get(run, 0) + 1
            out.add((run, seen[run]))
        return out

    sets, parent = [runs(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = [new if p == old else p for p in parent]
    return dict(enumerate(parent))


def test_links_match_brute_force(spark):
    texts = [changed(prose(k, 100), *range(0, 20 * (i % 3), 20)) if i else prose(k, 100) for k in range(20) for i in range(4)]
    assert dict(near_duplicate_classes(documents(spark, texts)).collect()) == brute_force_classes(texts)


def test_a_lower_similarity_admits_other_lengths(spark):
    docs = documents(spark, [prose(1, 100), prose(1, 100) + " " + prose(2, 30)])
    assert dict(near_duplicate_classes(docs, similarity=0.7).collect()) == {0: 0, 1: 0}
    assert dict(near_duplicate_classes(docs).collect()) == {0: 0, 1: 1}


def template_texts(n, n_own):
    """Made-up texts of one template, most of them not quite similar enough to be copies, and copies of every 20th."""
    template, texts = prose(1, 300).split(), []
    for i in range(n):
        own, rng = list(template), random.Random(i)
        for k in range(n_own):
            own[300 // n_own * k + rng.randrange(300 // n_own)] = f"own{i}n{k}"
        texts.append(" ".join(own))
    return texts + [changed(texts[i], *range(5, 300, 50)) for i in range(0, n, 20)]


def test_copies_among_many_texts_of_one_template(spark):
    texts = template_texts(1000, 5)
    assert dict(near_duplicate_classes(documents(spark, texts)).collect()) == brute_force_classes(texts)


def test_one_document_of_each_class_stays(spark):
    docs = documents(spark, [prose(1, 80), prose(1, 80), prose(2, 80), None, ""])
    kept = remove_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert remove_near_duplicates(docs.limit(0)).count() == 0


def test_connected_labels(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7)], "a long, b long")
    assert dict(connected(links).collect()) == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def hits(text, items):
    words, hit, names = WORD.findall(lower(text)), set(), set()
    for name, item in items:
        own = WORD.findall(lower(item))
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words)):
            if size and tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                names.add(name)
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("block_bytes", [8_000_000, 400])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr("orderpulse.llm.contamination.BLOCK_BYTES", block_bytes)
    items = [("a", prose(1, 40)), ("b", prose(2, 10)), ("c", "Three short words"), ("d", None), ("e", "..."), ("f", "la " * 15), ("a2", prose(1, 40))]
    one, two = prose(1, 40).split(), prose(2, 10).split()
    texts = [
        *ODD_TEXTS,
        " ".join(["start", *one[5:15], "end"]),
        " ".join(["start", *one[5:14], "end"]),
        " ".join([*two[:9], "other", *two]).upper(),
        "we say three, SHORT words twice: three short words",
        "la " * 30 + prose(3, 50) + " la" * 9,
        " ".join(one[:12] + one[8:30]),
        prose(4, 500),
    ]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_passages(documents(spark, texts), benchmark)
    for r in found.collect():
        n_hit = sum(s.end - s.start for s in r.found["spans"])
        assert (r.found["n_words"], n_hit, r.found["items"]) == hits(texts[r.doc_id], items), r.doc_id
    docs = documents(spark, texts).withColumnRenamed("source", "found")
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.found for r in kept.collect()} == {"site"}
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts) if not hits(t, items)[1]}


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures_match_brute_force(spark):
    texts = [*ODD_TEXTS, prose(1, 200), "a b c d " * 30, prose(2, 60) + " # * $5 | <b> " + prose(2, 60), "one two one two one two", "a a a a"]
    for r in apply_quality_rules(documents(spark, texts)).collect():
        found = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed
        assert found == measures(texts[r.doc_id]), r.doc_id


def test_lines_that_a_host_repeats(spark):
    notice = "Subscribe to our letter 12 today"
    texts = [f"{prose(i, 80)}\n{notice.replace('12', str(i))}" for i in range(8)] + ["\n".join([notice] * 20 + [prose(99, 30)])] + [f"{prose(50, 80)}\n{notice}"]
    docs = documents(spark, texts, ["a"] * 9 + ["b"])
    verdicts = {r.doc_id: r for r in apply_quality_rules(docs, max_docs=5).collect()}
    assert [verdicts[i].n_removed for i in (0, 7, 9)] == [0, 6, 0] and verdicts[0].kept and verdicts[9].kept
    assert verdicts[8].n_removed == 120 and not verdicts[8].kept
    hosts = documents(spark, [f"{prose(i, 80)}\n{notice}" for i in range(30)])
    kept = keep_good_documents(hosts)
    assert kept.columns == hosts.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {i: prose(i, 80) for i in range(1, 30)} | {0: f"{prose(0, 80)}\n{notice}"}
    assert keep_good_documents(hosts.limit(0)).count() == 0


def test_long_passages_that_a_host_repeats(spark):
    passage = prose(77, 400)
    docs = documents(spark, [f"{prose(i, 300)}\n{passage}" for i in range(25)])
    assert [r.n_removed for r in apply_quality_rules(docs).orderBy("doc_id").collect()] == [0] + [400] * 24
    assert {r.doc_id: passage in r.text for r in keep_good_documents(docs).collect()} == {i: i == 0 for i in range(25)}


def test_one_of_many_near_copies_survives_the_line_rules(spark):
    """Copies of a made-up text with a word changed in one line each, after a short document with one of the lines."""
    lines = [prose(i, 12) for i in range(12)]
    copies = ["\n".join(changed(x, 5) if k == i % 12 else x for k, x in enumerate(lines)) for i in range(36)]
    copies = [f"{x} own{i}" for i, x in enumerate(copies)]
    docs = documents(spark, [lines[3], *copies])
    good = keep_good_documents(docs)
    assert {r.doc_id: r.text for r in remove_near_duplicates(good).collect()} == {1: copies[0]}


def test_long_texts_have_no_false_repeats(spark):
    """The hashes of the two made-up windows agree in their first 43 bits."""
    text = " ".join(["one two w7516006", *(f"x{i}" for i in range(70_000)), "one two w8729832"])
    assert [r.n_repeat_words for r in apply_quality_rules(documents(spark, [text])).collect()] == [0]

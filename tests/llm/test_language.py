"""Byte models against plain counting, and languages of held-out texts."""

import random
from collections import Counter, defaultdict
from math import log2

import numpy as np
from pyspark.sql import functions as F

from orderpulse.llm import language
from orderpulse.llm.jobs import document_languages
from orderpulse.llm.language import BEFORE, ORDER, LanguageModel, byte_runs, context_tree, learn_languages, predicted_language


def plain_cost(texts):
    """Bits for a byte after a context, with counts in dictionaries."""
    counts = [defaultdict(Counter) for _ in range(ORDER + 1)]
    for text in texts:
        led = BEFORE + text
        for i in range(ORDER, len(led)):
            for length in range(ORDER + 1):
                counts[length][led[i - length : i]][led[i]] += 1

    def cost(context, byte):
        bits, gone = 0.0, set()
        for length in range(ORDER, -1, -1):
            left = {b: n for b, n in counts[length].get(context[ORDER - length :], {}).items() if b not in gone}
            if left:
                total = sum(left.values()) + len(left)
                if byte in left:
                    return bits + log2(total / left[byte])
                bits, gone = bits + log2(total / len(left)), gone | set(left)
        return bits + log2(256 - len(gone))

    return cost


def learned(texts):
    return context_tree(*np.unique(byte_runs([BEFORE + t for t in texts])[0], return_counts=True))


def test_code_lengths_equal_plain_counting(monkeypatch):
    rng = random.Random(6)
    texts = [bytes(rng.choice(b"abcd \xc3\xa4") for _ in range(rng.randrange(1, 60))) for _ in range(9)]
    tree, cost = learned(texts), plain_cost(texts)
    for context in (b"abc", b"aaa", b"zbc", b"zzc", b"zzz", BEFORE, b"\xc3\xa4a"):
        runs = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint32)
        bits = language.code_lengths(tree, runs)
        assert np.allclose(bits, [cost(context, b) for b in range(256)], atol=1e-3)
        assert abs(np.exp2(-bits).sum() - 1) < 1e-3
    scored = [b"", b"abca", b"dzab \xff cd", b"a"]
    expected = [sum(cost((BEFORE + t)[i : i + ORDER], t[i]) for i in range(len(t))) for t in scored]
    for size in (3, 10**6):  # texts may be scored in parts
        monkeypatch.setattr(language, "BYTES", size)
        assert np.allclose(LanguageModel(["x"], [tree]).lengths(scored)[:, 0], expected, atol=1e-2)


def sentences(seed, lang):
    """Made-up texts in two languages."""
    words = {"en": "the of and house with thing other when", "de": "der und nicht mit über größer schön ein"}[lang].split()
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(rng.randrange(4, 50)))


def test_held_out_texts(spark, tmp_path):
    rows = [(i, sentences(i, lang), lang, "site", -1.0) for i, lang in enumerate(["en", "de"] * 100)]
    odd = [None, "", "12 34 !?", "the house and the other thing " * 70_000, "12 и", sentences(1, "de").upper()]
    rows += [(200 + i, text, "en" if i == 3 else None, None, 0.0) for i, text in enumerate(odd)]
    schema = "doc_id long, text string, lang string, source string, score double"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out.values())
    assert all(out[i].lang_pred == lang for i, _, lang, _, _ in rows[:200])
    assert [out[i].lang_pred for i in range(200, 204)] == ["und", "und", "und", "en"]
    assert out[204].lang_pred in {"en", "de"}
    held_out = {r.doc_id for r in spark.range(206).filter(F.crc32(F.col("id").cast("string")) % 5 == 0).toDF("doc_id").collect()}
    assert {i for i, r in out.items() if r.held_out} == held_out


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = learn_languages(docs)
    assert model.languages == []
    assert docs.select(predicted_language(model, F.col("text")).alias("p")).first().p.asDict() == {"language": "und", "score": 0.0}
    assert docs.limit(0).select(predicted_language(model, F.col("text"))).count() == 0

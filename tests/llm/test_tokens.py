"""Token counts, token files and packing against the tokenizers library."""

import os
import random
from array import array
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderpulse.llm import packing, tokens
from orderpulse.llm.packing import pack_documents
from orderpulse.llm.prefix_counts import PrefixCounter, counts_by_prefix, fitting_chars, prefix_token_counts
from orderpulse.llm.shared import new_folder, open_folder
from orderpulse.llm.token_files import TokenFile, read_token_files, write_token_files
from orderpulse.llm.tokens import TextEncoder

from .builders import ODD_TEXTS, documents, prose

BYTES, WORDS = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
pytestmark = pytest.mark.skipif(not os.path.exists(BYTES), reason="TOKENIZER_DIR names no tokenizer files")
TEXTS = [*ODD_TEXTS, prose(1, 3000), prose(2, 9000), "Well, this is fine.\nIs it?"]


library = cache(Tokenizer.from_file)


def encoded(path, text):
    return library(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_equal_the_library(path, spark, data_dir):
    stored = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts = TEXTS + stored
    whole = Tokenizer.from_file(path)
    for text, ids in zip(texts, TextEncoder(path).ids(texts), strict=True):
        assert ids == array("I", whole.encode(text or "", add_special_tokens=False).ids).tobytes(), (text or "")[:80]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_do_not_depend_on_the_texts_around(path, monkeypatch):
    rng = random.Random(5)
    signs = [*"abTH  \n\n\t\r..,,;!'_-12&é×÷İп北", "\xa0", "\u2003", "’", "\u0301", "the", "'s", "<|endoftext|>"]  # made-up texts
    texts = [None, ",", "", " ", "\n", *("".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(3000)), "", None]
    expected = [array("I", encoded(path, t)).tobytes() for t in texts]
    monkeypatch.setattr(tokens, "SLICE", 500)
    encoder = TextEncoder(path, memory=2000)  # forgets pieces again and again
    assert list(encoder.ids(texts)) == expected
    assert list(encoder.ids(pa.array(texts)[7:900])) == expected[7:900]
    assert [next(encoder.ids([t])) for t in texts[:200]] == expected[:200]
    assert len(encoder.known) + len(encoder.earlier) < 2000


def test_counts_of_every_prefix(spark):
    texts = [t if t is None else t[:60] for t in TEXTS]
    found = {r.doc_id: r for r in prefix_token_counts(documents(spark, texts), BYTES, budget=7).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        expected = [len(encoded(BYTES, text[:end])) for end in range(1, len(text) + 1)]
        assert counts_by_prefix(found[i].changes).tolist() == expected, text
        assert found[i].n_tokens == (expected[-1] if expected else 0)
        assert found[i].n_bytes == len(text.encode())
        fits = max((end for end, n in enumerate(expected, 1) if n <= 7), default=0)
        assert found[i].fitting_chars == fitting_chars(found[i].changes, 7) == fits


@pytest.mark.parametrize("word", ["plain", " blank", " Été", "Straße", "?!"])
def test_prefix_counts_of_single_words(word):
    changes = PrefixCounter(BYTES).changes(word)
    assert counts_by_prefix(changes).tolist() == [len(encoded(BYTES, word[:end])) for end in range(1, len(word) + 1)]


def test_totals_of_stored_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    whole = Tokenizer.from_file(BYTES)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in prefix_token_counts(docs, BYTES, budget=1024, table=False).collect():
        assert r.n_tokens == len(whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)


def test_token_files_round_trip(spark):
    folder = new_folder(spark, "tokens")
    files = write_token_files(documents(spark, TEXTS).repartition(3), BYTES, folder, end_id=0)
    rows = sorted(read_token_files(spark, folder, files).collect())
    start = 0
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for r in rows:
        expected = [*encoded(BYTES, TEXTS[r.doc_id]), 0]
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.start, r.n_tokens) == (expected, start, len(expected))
        start += len(expected)
    some = read_token_files(spark, folder, files, doc_ids=[3, 7]).collect()
    assert sorted(some) == [rows[3], rows[7]]


def test_damaged_frame_is_noticed(spark):
    folder = new_folder(spark, "tokens")
    [(name, _, _)] = write_token_files(documents(spark, ["one two three"]), BYTES, folder, end_id=0)
    files, root = open_folder(folder)
    with files.open_input_file(f"{root}/{name}") as source:
        data = bytearray(source.read())
    import io

    assert TokenFile(io.BytesIO(data)).ids(0).tolist() == [*encoded(BYTES, "one two three"), 0]
    data[12] ^= 255
    with pytest.raises(Exception):
        TokenFile(io.BytesIO(data)).ids(0)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    folder = new_folder(spark, "tokens")
    files = write_token_files(none, BYTES, folder, end_id=0)
    assert read_token_files(spark, folder, files).count() == 0
    assert pack_documents(none, WORDS, 64, 1).count() == prefix_token_counts(none, BYTES, 5).count() == 0


@pytest.mark.parametrize(
    "texts, partitions, held",
    [([*TEXTS, *(prose(i, 1 + 7 * i % 60) for i in range(300))], 5, 500_000), (["one", "two words", None] * 1_500, 1, 700)],
)
def test_packing_places_every_token_once(spark, monkeypatch, texts, partitions, held):
    monkeypatch.setattr(packing, "PIECES", held)  # short texts fill a task in several parts
    capacity = 256
    rows = pack_documents(documents(spark, texts).coalesce(1).repartition(partitions), WORDS, capacity, end_id=1).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    total = 0
    for i, text in enumerate(texts):
        ids = [*encoded(WORDS, text), 1]
        total += len(ids)
        cuts = [ids[at : at + capacity] for at in range(0, len(ids), capacity)]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in pieces] == [(k, k * capacity, len(c)) for k, c in enumerate(cuts)]
        assert [r.ids_crc32 for r in pieces] == [crc32(array("I", c).tobytes()) for c in cuts]
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    assert len(by_sequence) <= 1.02 * total / capacity + 1

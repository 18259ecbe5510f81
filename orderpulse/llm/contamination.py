"""Benchmark passages inside documents, found by winnowed fingerprints.

Both sides hash every run of a few words and keep the smallest hash of each
window of such runs.  Any shared span of ``span`` words then shares a kept hash,
whatever stands around it.  The hashes are joined, and each match is extended
word by word to the whole shared span, so chance matches fall away.

The benchmark is joined in blocks of bounded size, each sent to all tasks;
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.shared import stored

#: Bytes of benchmark text in one block.
BLOCK_BYTES = 8_000_000

#: Text hashed at once, which bounds memory at about forty times as much.
CHUNK_BYTES = 1_000_000

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)

#: Bytes of words, A to Z in lower case: digits, letters and all bytes of other characters; 0 elsewhere.
WORD_BYTES = np.zeros(256, np.uint8)
WORD_BYTES[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]
WORD_BYTES[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = [*b"abcdefghijklmnopqrstuvwxyz"]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of UTF-8 texts, and where each text's words begin (with the end at last)."""
    data = WORD_BYTES[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    is_word = data != 0
    edges = np.flatnonzero(np.diff(is_word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, text_starts)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = ends - starts
    letters = data[is_word].astype(np.uint64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), MULTIPLIER))
    return _mixed(np.add.reduceat(letters * powers[place], firsts)), bounds


def run_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; ``NONE`` where they leave the text."""
    out = np.full(len(words), NONE)
    n = len(words) - size + 1
    if n <= 0:
        return out
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * MULTIPLIER + words[i : i + n]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:n] == text[size - 1 :]
    out[:n][inside] = _mixed(total)[inside]
    return out


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places whose hash is the smallest of some window of ``window`` places."""
    padded = np.concatenate([hashes, np.full(window - 1, NONE)])
    least = padded[: len(hashes)]
    for i in range(1, window):
        least = np.minimum(least, padded[i : i + len(hashes)])
    kept = hashes == least
    for i in range(1, window):
        kept[i:] |= hashes[i:] == least[:-i]
    return np.flatnonzero(kept & (hashes != NONE))


class Fingerprints:
    """A block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str, str]], span: int, run: int):
        self.span, self.run = span, run
        self.names = [name for name, _ in items]
        self.words, self.bounds = word_hashes([text.encode() for _, text in items])
        sizes = np.diff(self.bounds)
        self.tables = {run: self._table(run, span - run + 1, sizes >= span)}
        for size in set(sizes[(sizes > 0) & (sizes < span)].tolist()):  # short items are one window each
            self.tables[-size] = self._table(size, 1, sizes == size)

    def _table(self, run: int, window: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = run_hashes(self.words, self.bounds, run)
        places = winnowed(hashes, window)
        places = places[chosen[np.searchsorted(self.bounds, places, "right") - 1]]
        order = np.argsort(hashes[places], kind="stable")
        return hashes[places][order], places[order]

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
        """Per text: its number of words, the shared spans (words, end exclusive), and the items they come from."""
        words, bounds = word_hashes(texts)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        names: list[set[str]] = [set() for _ in texts]
        for size, (hashes, places) in self.tables.items():
            if not len(hashes):
                continue
            own = run_hashes(words, bounds, abs(size))
            at = winnowed(own, self.span - self.run + 1 if size > 0 else 1)
            first, last = np.searchsorted(hashes, own[at], "left"), np.searchsorted(hashes, own[at], "right")
            seen: set[tuple[int, int, int]] = set()
            for i in np.flatnonzero(last > first):
                text = int(np.searchsorted(bounds, at[i], "right")) - 1
                for place in places[first[i] : last[i]]:
                    item = int(np.searchsorted(self.bounds, place, "right")) - 1
                    shift = int(at[i]) - int(place)
                    if (text, item, shift) in seen:
                        continue
                    seen.add((text, item, shift))
                    for start, end in self._shared(words, bounds[text : text + 2], item, shift, min(self.span, abs(size)) if size < 0 else self.span):
                        spans[text].append((start - int(bounds[text]), end - int(bounds[text])))
                        names[text].add(self.names[item])
        return np.diff(bounds), spans, names

    def _shared(self, words: np.ndarray, limits: np.ndarray, item: int, shift: int, least: int) -> Iterator[tuple[int, int]]:
        """Runs of at least ``least`` equal words when the item is laid over the text at ``shift``."""
        start = max(int(limits[0]), int(self.bounds[item]) + shift)
        end = min(int(limits[1]), int(self.bounds[item + 1]) + shift)
        equal = words[start:end] == self.words[start - shift : end - shift]
        edges = np.flatnonzero(np.diff(equal, prepend=False, append=False))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= least:
                yield start + a, start + b


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode())
        size += len(chunk[-1])
        if size > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"), F.col(text_col).alias("text"))
    items = items.filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for block in range(n):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(n)) == block).collect()]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = 10,
    run: int = 5,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with a struct ``found`` in place of any column of that name.

    Words are runs of letters, digits and characters beyond ASCII, without regard
    to ASCII case.  A passage is ``span`` consecutive words of an item, or all of
    a shorter one.  ``found`` has ``n_words``, the ``spans`` of words that lie in
    passages, merged and in order, and the distinct ``items`` they come from,
    sorted.  Null texts and items have no words; an item without an id is listed
    as an empty string.
    """
    spark = docs.sparkSession
    out = docs.withColumn("found", F.lit(None).cast(f"struct<{FOUND.replace(' long', ':long').replace(' array', ':array')}>"))
    for block, items in enumerate(_blocks(benchmark, item_col, item_text_col)):
        sent = spark.sparkContext.broadcast(Fingerprints(items, span, run))

        @F.pandas_udf(FOUND)
        def search(texts, before, sent=sent):
            import pandas as pd

            counts, spans, names = [], [], []
            for chunk in _chunks(texts.tolist()):
                n, s, i = sent.value.search(chunk)
                counts += n.tolist()
                spans += s
                names += i
            for k, old in enumerate(before["spans"]):
                if old is not None:
                    spans[k] += [(x["start"], x["end"]) for x in old]
                    names[k] |= set(before["items"].iloc[k])
            spans = [[{"start": a, "end": b} for a, b in merged(s)] for s in spans]
            return pd.DataFrame({"n_words": counts, "spans": spans, "items": [sorted(i) for i in names]})

        if block:
            out = stored(out, "passages")
        out = out.withColumn("found", search(F.col(text_col), F.col("found")))
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 10, text_col: str = "text") -> DataFrame:
    """The documents without any benchmark passage, columns unchanged."""
    own = docs.toDF(*[f"own_{c}" for c in docs.columns])  # a column of theirs may be called as the result is
    found = find_benchmark_passages(own, benchmark, span, text_col=f"own_{text_col}")
    return found.filter(F.size("found.spans") == 0).select(own.columns).toDF(*docs.columns)

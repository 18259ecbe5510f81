"""Language of a text, by how short each language's byte model can code it.

A model is a tree of contexts, the up to three bytes before a byte, with counts of
what followed them (prediction by partial matching).  A byte that never followed the
longest known context costs an escape to the next shorter one, where the bytes of
the longer context are left out, as they are ruled out by then; the last resort is
any byte left.  So the chances of all 256 bytes add up to 1 everywhere, and a text's
code length is exact.  Counts stay as learned while texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of the longest context, and what stands before a text.
ORDER = 3
BEFORE = b"\n" * ORDER
#: Bytes of text that are scored at once.
BYTES = 1_000_000
UNKNOWN = "und"


def byte_runs(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with its longest context, as one number, and where each part's numbers start.

    Each part begins with the context of its first byte and holds at least that byte.
    """
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    runs = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        runs |= data[ORDER - back : len(data) - back] << np.uint32(8 * back)
    sizes = np.array([len(p) for p in parts], np.int64)
    ends = np.cumsum(sizes)[:-1]
    inside = np.ones(len(runs), bool)  # contexts that reach into the part before belong to no part
    for back in range(1, ORDER + 1):
        inside[ends - back] = False
    return runs[inside], np.cumsum(sizes - ORDER) - sizes + ORDER


class Contexts(NamedTuple):
    """Contexts of one length: what followed them, and costs in bits."""

    runs: np.ndarray  # context and next byte
    counts: np.ndarray  # binary logarithms
    contexts: np.ndarray
    total: np.ndarray  # divides the counts of a context that a search starts from
    escape: np.ndarray  # cost of leaving it for the next shorter one
    total_left: np.ndarray  # divides the shorter context's counts after this one was left
    escape_left: np.ndarray  # cost of leaving the shorter one then


def _log(values: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(values, 1)).astype(np.float32)


def context_tree(runs: np.ndarray, counts: np.ndarray) -> list[Contexts]:
    """Contexts of each length from none on, from distinct sorted ``runs`` of the longest."""
    tree: list[Contexts] = []
    held = []
    for length in range(ORDER + 1):
        own, at = np.unique(runs & np.uint32((1 << 8 * (length + 1)) - 1), return_inverse=True)
        n = np.bincount(at, counts, len(own)).astype(np.int64)
        contexts, at = np.unique(own >> np.uint32(8), return_inverse=True)
        total, distinct = np.bincount(at, n, len(contexts)).astype(np.int64), np.bincount(at, minlength=len(contexts))
        total_left, escape_left = np.ones(len(contexts)), np.zeros(len(contexts))
        if length:
            shorter, n_shorter, shorter_contexts, shorter_total, shorter_distinct = held[-1]
            # the shorter context loses all bytes that this one had
            had = np.bincount(at, n_shorter[np.searchsorted(shorter, own & np.uint32((1 << 8 * length) - 1))], len(contexts)).astype(np.int64)
            place = np.searchsorted(shorter_contexts, contexts & np.uint32((1 << 8 * (length - 1)) - 1))
            new = shorter_distinct[place] - distinct
            total_left = shorter_total[place] - had + new
            escape_left = np.where(new > 0, _log(total_left) - _log(new), 0)
        held.append((own, n, contexts, total, distinct))
        escape = _log(total + distinct) - _log(distinct)
        tree.append(Contexts(own, _log(n), contexts, _log(total + distinct), escape, _log(total_left), escape_left.astype(np.float32)))
    return tree


def _found(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def code_lengths(tree: list[Contexts], runs: np.ndarray) -> np.ndarray:
    """Bits for the last byte of each of the sorted ``runs`` after the bytes before it."""
    cost = np.zeros(len(runs), np.float32)
    left = np.arange(len(runs))  # runs without a cost so far
    below = np.full(len(runs), -1)  # place of the next longer context, if it was left by an escape
    for length in range(ORDER, -1, -1):
        now = tree[length]
        own = runs[left] & np.uint32((1 << 8 * (length + 1)) - 1)
        context, known = _found(now.contexts, own >> np.uint32(8))
        at, seen = _found(now.runs, own)
        came = below[left]
        longer = tree[min(length + 1, ORDER)]
        total = np.where(came < 0, now.total[context], longer.total_left[came])
        escape = np.where(came < 0, now.escape[context], longer.escape_left[came])
        cost[left] += np.where(seen, total - now.counts[at], np.where(known, escape, 0))
        below[left] = np.where(known, context, -1)
        left = left[~seen]
    cost[left] += np.log2(256 - len(tree[0].runs))
    return cost


class LanguageModel(NamedTuple):
    languages: list[str]
    trees: list[list[Contexts]]

    def lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's model needs for each text."""
        out = np.zeros((len(texts), len(self.languages)))
        parts, owners, held = [], [], 0

        def add() -> None:
            runs, starts = byte_runs(parts)
            distinct, at = np.unique(runs, return_inverse=True)
            for i, tree in enumerate(self.trees):
                np.add.at(out[:, i], owners, np.add.reduceat(code_lengths(tree, distinct)[at], starts, dtype=np.float64))

        for i, text in enumerate(texts):
            led = BEFORE + text
            for start in range(0, len(text), BYTES):
                parts.append(led[start : start + BYTES + ORDER])
                owners.append(i)
                held += len(parts[-1])
                if held > BYTES:
                    add()
                    parts, owners, held = [], [], 0
        if parts:
            add()
        return out


def learn_languages(
    docs: DataFrame, sample: int = 500, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Learn a model of each language from at most ``sample`` of its documents, picked by a hash of their ids.

    Rows without a language or text teach nothing; without any others the model knows no language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.filter("lang is not null and text <> ''")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = known.select("id", "lang").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= sample)
    chosen = known.join(F.broadcast(ids.select("id", "lang").distinct()), ["id", "lang"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100).to_pylist()
                for lang in {row["lang"] for row in part}:
                    runs, counts = np.unique(byte_runs([BEFORE + r["text"] for r in part if r["lang"] == lang])[0], return_counts=True)
                    columns = [pa.array([lang] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "run", "n"])

    counted = chosen.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, run long, n long")
    found = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow().sort_by([("lang", "ascending"), ("run", "ascending")])
    langs = np.array(found["lang"].to_pylist(), object)
    runs, counts = found["run"].to_numpy().astype(np.uint32), found["n"].to_numpy()
    languages = sorted(set(langs))
    return LanguageModel(languages, [context_tree(runs[langs == lang], counts[langs == lang]) for lang in languages])


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """``language, score`` of whole texts: whose model codes the text shortest, and its chance if all languages are equally likely.

    A null text, one without a letter, or any text if no language was learned, has the language ``und`` and a score of 0.
    """

    @F.pandas_udf("language string, score double")
    def predict(texts):
        import pandas as pd

        encoded = [t.encode() if t is not None and any(map(str.isalpha, t)) else b"" for t in texts]
        out = []
        for text, bits in zip(encoded, model.lengths(encoded)):
            if text and len(bits):
                best = int(bits.argmin())
                out.append((model.languages[best], 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            else:
                out.append((UNKNOWN, 0.0))
        return pd.DataFrame(out, columns=["language", "score"])

    return predict(text)

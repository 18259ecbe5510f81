"""Stretches of text that repeat themselves: runs of words with a period.

A run's words equal those one period later.  Every period that a text can hold is
probed on a grid of its own: a run is long enough to cover a place of the grid, so
the words at that place and one period on agree.  How far they go on agreeing, to
the right and to the left, is answered by a grammar of the texts.

The grammar comes from recompression.  Blocks of one letter become a letter, then
pairs of letters become a letter, in turns, until no letter occurs twice.  Equal
passages are cut alike but for a few letters at their ends, so a comparison climbs
through letters of growing length and comes down where the passages part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that share one grammar, and places that are compared at once.
WORDS, PLACES = 300_000, 1_000_000
#: Texts taken over from Arrow at a time.
SLICE = 200


class Level(NamedTuple):
    letters: np.ndarray
    up: np.ndarray  # place of the letter one level up that holds this one
    first: np.ndarray  # for each letter one level up, where it starts on this level, and the end
    blocks: bool  # whether the next level joins blocks of equal letters, else pairs


def _joined(letters: np.ndarray, starts: np.ndarray, names: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    first = np.flatnonzero(starts)
    up = np.cumsum(starts, dtype=np.int32) - 1
    return Level(letters, up, np.append(first, len(letters)).astype(np.int32), blocks), names


def grammar(letters: np.ndarray) -> list[Level]:
    """Levels of the grammar; on the last all letters differ.

    ``letters`` are numbers from 0, and both ends hold letters that occur nowhere
    else, so that every comparison of two places comes to an end.
    """
    levels, letters, sides = [], letters.astype(np.int64), np.random.default_rng(0)
    while True:
        used = int(letters.max()) + 1
        if np.bincount(letters, minlength=used).max() < 2:
            levels.append(Level(letters, letters[:0], letters[:0], False))
            return levels
        same = letters[1:] == letters[:-1]
        if same.any():
            starts = np.append(True, ~same)
            first = np.flatnonzero(starts)
            sizes, held = np.diff(np.append(first, len(letters))), letters[first]
            long = sizes > 1
            names = held.copy()
            _, new = np.unique(held[long] * (len(letters) + 1) + sizes[long], return_inverse=True)
            names[long] = used + new
            level, letters = _joined(letters, starts, names, True)
            levels.append(level)
            used = int(letters.max()) + 1
        # a letter is either always the left one of a pair or always the right one
        while True:
            side = sides.integers(0, 2, used, dtype=bool)[letters]
            paired = side[:-1] & ~side[1:]
            if paired.any():
                break
        starts = np.append(True, ~paired)
        names = letters[starts]
        at = np.flatnonzero(paired)
        _, new = np.unique(letters[at] * used + letters[at + 1], return_inverse=True)
        names[np.cumsum(starts)[at] - 1] = used + new
        level, letters = _joined(letters, starts, names, False)
        levels.append(level)
        _, letters = np.unique(letters, return_inverse=True)


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many letters from places ``a`` and ``b`` on agree, to the right (``step`` 1) or to the left (-1).

    The places of each pair must differ.
    """
    begun, query = a, np.arange(len(a))
    parted = []
    for level in levels:  # up, for as long as whole letters agree
        differ = level.letters[a] != level.letters[b]
        out = [(query[differ], a[differ], b[differ])]
        go = ~differ
        query, a, b = query[go], a[go], b[go]
        if len(query):
            over_a, over_b = level.up[a], level.up[b]
            if step > 0:
                done_a, done_b = a - level.first[over_a], b - level.first[over_b]
                left_a, left_b = level.first[over_a + 1] - a, level.first[over_b + 1] - b
            else:
                done_a, done_b = level.first[over_a + 1] - 1 - a, level.first[over_b + 1] - 1 - b
                left_a, left_b = a - level.first[over_a] + 1, b - level.first[over_b] + 1
            inside = (done_a > 0) | (done_b > 0)
            by = np.where(inside, np.minimum(left_a, left_b) if level.blocks else 1, 0) * step
            a, b = a + by, b + by
            if level.blocks:  # the shorter rest of a block ends where the longer goes on
                differ = inside & (left_a != left_b)
                out.append((query[differ], a[differ], b[differ]))
                go = ~differ
                query, a, b = query[go], a[go], b[go]
            a, b = level.up[a], level.up[b]
        parted.append(out)
    query, a, b = (np.concatenate(c) for c in zip(*parted[-1]))
    for level, out in zip(levels[-2::-1], parted[-2::-1]):  # down, into the first letters that differ
        if step > 0:
            size_a, size_b = level.first[a + 1] - level.first[a], level.first[b + 1] - level.first[b]
            a, b = level.first[a], level.first[b]
        else:
            size_a, size_b = level.first[a + 1] - level.first[a], level.first[b + 1] - level.first[b]
            a, b = level.first[a + 1] - 1, level.first[b + 1] - 1
        by = (level.letters[a] == level.letters[b]) * (np.minimum(size_a, size_b) if level.blocks else 1) * step
        query, a, b = (np.concatenate(c) for c in zip((query, a + by, b + by), *out))
    found = np.empty(len(begun), np.int64)
    found[query] = (a - begun[query]) * step
    return found


def _grid(letters: np.ndarray, ends: np.ndarray, lengths: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of each period's grid whose letter recurs one period on, and that period, in bounded parts.

    Texts are in order of falling length, so a period is probed only where texts are long enough for it.
    """
    places, periods, held = [], [], 0
    for period in range(1, int(lengths[0]) // 2 + 1):
        end = int(ends[np.searchsorted(-lengths, -max(least, 2 * period), "right") - 1])
        stride = max(period, least - period)
        at = np.flatnonzero(letters[: end - period : stride] == letters[period:end:stride]) * stride
        places.append(at)
        periods.append(np.full(len(at), period))
        held += len(at)
        if held > PLACES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray], least: int) -> list[np.ndarray]:
    """For each text of word numbers, its runs as rows ``start, length, period`` in order.

    Each run has its smallest period, at least two of them and ``least`` words, and is as long as it can be.
    """
    order = sorted((i for i, t in enumerate(texts) if len(t) >= least), key=lambda i: -len(texts[i]))
    none = np.empty((0, 3), np.int64)
    out = [none] * len(texts)
    if not order:
        return out
    lengths = np.array([len(texts[i]) for i in order])
    border = max(int(texts[i].max()) for i in order) + 1  # a letter of its own before, between and after texts
    parts = [np.array([border])]
    for n, i in enumerate(order, 1):
        parts += [texts[i], np.array([border + n])]
    letters = np.concatenate(parts)
    ends = np.cumsum(lengths + 1)  # place of the border after each text
    levels = grammar(letters)
    found = [none]
    for place, period in _grid(letters, ends, lengths, least):
        right = agreement(levels, place, place + period, 1)
        left = agreement(levels, place - 1, place + period - 1, -1)
        length = left + right + period
        whole = length >= np.maximum(least, 2 * period)
        found.append(np.unique(np.stack([place - left, length, period], 1)[whole], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # a multiple of a period gives the same stretch again, after the period itself
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[: len(runs)]]
    starts = ends - lengths
    bounds = np.searchsorted(runs[:, 0], np.append(starts, ends[-1]))
    for n, i in enumerate(order):
        out[i] = runs[bounds[n] : bounds[n + 1]] - [starts[n], 0, 0]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that a run repeats, joined by blanks."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every whole text: ``doc_id, runs, collapsed``.

    Words are what ASCII white space separates, and are numbered from 0.  ``runs`` are
    ``start, length, period`` by start, then period, of all stretches with at least two
    periods and ``least`` words.  ``collapsed`` is the text with only the first period of
    each run, its words joined by single blanks.  A null, empty or blank text has no runs
    and collapses to an empty one.  Null and repeated ids are kept; an empty table gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[list[bytes]] = []
        held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids.append(doc_id)
                    texts.append((text or b"").split())
                    held += len(texts[-1])
                    if held > WORDS or len(ids) > 10 * SLICE:
                        yield described(ids, texts)
                        ids, texts, held = [], [], 0
        if ids:
            yield described(ids, texts)

    def described(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
        bounds = np.cumsum([len(words) for words in texts])[:-1]
        runs = find_runs(np.split(numbers.astype(np.int64), bounds), least)
        offsets = np.append(0, np.cumsum([len(r) for r in runs])).astype(np.int32)
        fields = [pa.array(c) for c in np.concatenate(runs).T]
        listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(RUNS.value_type)))
        collapsed = pa.array([_collapsed(w, r) for w, r in zip(texts, runs)], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), listed.cast(RUNS), collapsed], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(search, SCHEMA)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))

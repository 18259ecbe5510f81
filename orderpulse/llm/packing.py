"""Packing of tokenised documents into sequences of fixed length, as few as possible.

Every task packs its own documents best-fit and closes the sequences that are
nearly full.  What stays underfull goes on as an item of its own, with others
from several tasks, to the next round of best-fit, until one task holds the rest
or sequences no longer combine.  Only places travel between rounds, never texts
or token ids, and a task's share of sequences is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.shared import stored
from orderpulse.llm.tokens import text_encoder

#: Underfull sequences that one task packs in a later round.
SHARE = 50_000

#: Texts that are encoded at a time, and pieces that a task holds before it packs them.
TEXTS, PIECES = 1_000, 500_000
#: Characters of distinct pieces of text that the encoder remembers, beside what earlier work left in the process.
MEMORY = 7_000_000

SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, closed boolean"
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of each item, and how full each bin is; long items first, each where the least room stays."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    filled: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin with room r exists
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            same = by_room[room]
            chosen = same.pop()
            if not same:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(filled)
            filled.append(0)
        bins[item], offsets[item] = chosen, filled[chosen]
        filled[chosen] += length
        if left := room - length:
            by_room.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return bins, offsets, filled


def _emit(columns: dict[str, np.ndarray], filled: np.ndarray, capacity: int, slack: int, level: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Rows with numbers for their sequences that no other task or round gives."""
    bins = columns["sequence_id"]
    columns["closed"] = np.full(len(bins), True) if last else filled[bins] >= capacity - slack
    columns["sequence_id"] = bins + (level << 56) + (TaskContext.get().partitionId() << 32)
    for first in range(0, len(bins), 50_000):
        part = slice(first, first + 50_000)
        masks = {"doc_id": columns["no_id"][part]}
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[c][part], mask=masks.get(c)) for c in COLUMNS], schema=ARROW
        )


ARROW = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("closed", pa.bool_())]
)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, slack: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document, cut only where longer than ``capacity`` tokens, in a sequence.

    A document is its text's ids and ``end_id``; a null or empty text is that one
    alone.  Sequences with at most ``slack`` free places close at once.  Returns
    one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Offsets in a sequence start at 0 and leave no gap.  Null and
    repeated document ids are kept; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    end = int(end_id).to_bytes(4, "little")

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces, held, packed = text_encoder(tokenizer, MEMORY), [], 0, 0
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                ids_of, texts = batch.slice(first, TEXTS).columns
                new = []
                for doc_id, ids in zip(ids_of.to_pylist(), encoder.ids(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        new.append((doc_id or 0, piece, at // 4, len(part) // 4, crc32(part), doc_id is None))
                pieces.append(np.array(new, np.int64))
                held += len(new)
                if held >= PIECES:
                    packed = yield from pack_pieces(np.concatenate(pieces), packed)
                    pieces, held = [], 0
        if pieces:
            yield from pack_pieces(np.concatenate(pieces), packed)

    def pack_pieces(pieces: np.ndarray, packed: int) -> Iterator[pa.RecordBatch]:
        """Pack ``pieces`` by themselves; the task has ``packed`` sequences already, and more when this returns."""
        columns = dict(zip(["doc_id", "piece", "start", "length", "ids_crc32", "no_id"], pieces.T))
        columns["piece"], columns["no_id"] = columns["piece"].astype(np.int32), columns["no_id"].astype(bool)
        bins, columns["offset"], filled = best_fit(columns["length"], capacity)
        columns["sequence_id"] = bins + packed
        yield from _emit(columns, np.append(np.zeros(packed, np.int64), filled), capacity, slack, 0, False)
        return packed + len(filled)

    def later_round(level: int, last: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not (batches := list(batches)):
                return
            held = pa.Table.from_batches(batches)
            columns = {c: held[c].to_numpy() for c in COLUMNS if c != "doc_id"}
            columns["no_id"] = held["doc_id"].is_null().to_numpy()
            columns["doc_id"] = held["doc_id"].fill_null(0).to_numpy()
            items, item = np.unique(columns["sequence_id"], return_inverse=True)
            lengths = np.bincount(item, columns["length"], len(items)).astype(np.int64)
            bins, offsets, filled = best_fit(lengths, capacity)
            columns["sequence_id"] = bins[item]
            columns["offset"] = columns["offset"] + offsets[item]
            yield from _emit(columns, np.array(filled), capacity, slack, level, last)

        return pack

    state = stored(rows.mapInArrow(first_round, SCHEMA), "packing")
    closed, before, level = [state.filter("closed")], None, 1
    while left := state.filter("not closed and offset = 0").count():
        last = left <= SHARE or before is not None and left > 0.99 * before
        parts = -(-left // SHARE)
        items = state.filter("not closed").repartition(parts, "sequence_id")
        state = stored(items.mapInArrow(later_round(level, last), SCHEMA), "packing")
        closed.append(state.filter("closed"))
        before, level = left, level + 1
    out = closed[0]
    for more in closed[1:]:
        out = out.unionByName(more)
    return out.drop("closed")

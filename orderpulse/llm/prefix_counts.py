"""Exact token counts of every prefix of every text, by dynamic programming.

The count after each character answers how many tokens any cut of a text has
and how much of it fits a budget, without encoding it again.  Counts may fall
from one character to the next, where a longer token replaces several short
ones, so the table stores the change at each character, one signed byte each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from orderpulse.llm.tokens import BYTE_LETTERS, LETTER, MEMORY, SPACE

#: Plain words, the punctuation that ends them, and white space with what follows it.
#: The tokens of a prefix of such a unit depend on nothing outside it.
UNIT = re.compile(
    f" ?[{LETTER}]+(?=[{SPACE}.,;:!?]|$)|[.,;:!?]+(?=[{SPACE}]|$)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
)
PLAIN = re.compile(f" ?[{LETTER}]+|[.,;:!?]+")
BLANK = re.compile(f"[{SPACE}]*")

#: The vocabulary's letter for each byte, in the form that ``str.translate`` takes.
LETTERS = BYTE_LETTERS.tobytes().decode("utf-16-le")


class PrefixCounter(dict):
    """Changes of the token count at each character of a unit, by unit.

    For byte-level BPE.  The last token of a prefix's encoding is the one token
    that ends the prefix and that merges leave apart from the last token of the
    rest, so each prefix takes its count from a shorter one.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.is_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else r"(?!)")
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        self.apart: dict[tuple[str, str], bool] = {}
        self.held = 0

    def _stay_apart(self, left: str, right: str) -> bool:
        found = [t.value for t in self.tokenizer.model.tokenize(left + right)]
        self.apart[left, right] = out = found == ([left, right] if left else [right])
        return out

    def _piece(self, piece: str) -> list[int]:
        """Token counts of the prefixes of one piece, written in the vocabulary's byte letters."""
        last, counts, vocabulary, apart = [""], [0], self.vocabulary, self.apart.get
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                token = piece[start:end]
                if token in vocabulary:
                    pair = last[start], token
                    if (known := apart(pair)) or known is None and self._stay_apart(*pair):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
        return counts

    def _counts(self, unit: str) -> list[int]:
        """Token counts of the prefixes of a unit without special strings."""
        out, before = [], 0
        blank = BLANK.match(unit).end()
        for piece, (start, end) in self.split(unit):
            counts = self._piece(piece)
            at = 0
            for char in unit[start:end]:
                at += len(char.encode())
                out.append(before + counts[at])
            before += counts[-1]
        if blank > 1:  # a prefix that ends in white space has it as one piece
            spaces = self.split(unit[:blank])
            if len(spaces) == 1:
                counts, at = self._piece(spaces[0][0]), 0
                for i, char in enumerate(unit[:blank]):
                    at += len(char.encode())
                    out[i] = counts[at]
        return out

    def __missing__(self, unit: str) -> bytes:
        if PLAIN.fullmatch(unit):
            data = unit.encode()
            counts = self._piece(data.decode("latin-1").translate(LETTERS))
            if len(data) > len(unit):  # keep the counts between characters
                counts = [n for n, byte in zip(counts, data) if byte & 0xC0 != 0x80] + counts[-1:]
            deltas = bytes([(b - a) & 255 for a, b in pairwise(counts)])
        else:
            deltas = self._mixed(unit)
        if self.held > MEMORY:
            self.clear()
            self.held = 0
        if len(unit) <= 100:
            self[unit] = deltas
            self.held += len(unit)
        return deltas

    def _mixed(self, unit: str) -> bytes:
        counts, before = [], 0
        for i, part in enumerate(self.is_special.split(unit)):
            if i % 2:  # until its last character, a special string is ordinary text after the part before it
                head = parts_before + part[:-1]
                counts[len(counts) - len(parts_before) :] = [base + n for n in self._counts(head)]
                before += 1
                counts.append(before)
            else:
                parts_before, base = part, before
                found = self._counts(part) if part else []
                counts += [before + n for n in found]
                before = counts[-1] if counts else 0
        return np.diff(np.array(counts), prepend=0).astype(np.int8).tobytes()

    def changes(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, UNIT.findall(text))) if text else b""


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """The worker process's counter for a tokenizer file."""
    return PrefixCounter(path)


def counts_by_prefix(changes: bytes) -> np.ndarray:
    """Tokens of the first 1, 2, ... characters of a text."""
    return np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64)


def fitting_chars(changes: bytes, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    fits = np.flatnonzero(counts_by_prefix(changes) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_token_counts(
    docs: DataFrame, tokenizer: str, budget: int, id_col: str = "doc_id", text_col: str = "text", table: bool = True
) -> DataFrame:
    """Token counts of whole texts and of all their prefixes.

    Returns one row per input row: the id, ``n_bytes`` of UTF-8, ``n_tokens``,
    ``fitting_chars`` (the longest prefix within ``budget`` tokens) and, with
    ``table``, ``changes``: the change of the count at each character, which
    ``counts_by_prefix`` and ``fitting_chars`` read.  Null texts count as empty:
    zeros.  Ids are passed on as they are, null and repeated ones too.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            changes = [counter.changes(t) for t in batch.column(2).to_pylist()]
            totals = [int(np.frombuffer(c, np.int8).sum(dtype=np.int64)) for c in changes]
            fits = [len(np.frombuffer(c, np.int8)) if n <= budget and len(c) <= budget else fitting_chars(c, budget)
                    for c, n in zip(changes, totals)]
            out = [batch.column(0), batch.column(1), pa.array(totals, pa.int64()), pa.array(fits, pa.int64())]
            names = [id_col, "n_bytes", "n_tokens", "fitting_chars"]
            if table:
                out.append(pa.array(changes, pa.binary()))
                names.append("changes")
            yield pa.RecordBatch.from_arrays(out, names)

    schema = f"`{id_col}` {id_type}, n_bytes long, n_tokens long, fitting_chars long" + ", changes binary" * table
    return rows.mapInArrow(count, schema)

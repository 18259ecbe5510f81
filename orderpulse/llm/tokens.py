"""Token ids of whole texts, with one tokenizer call per new word instead of per text."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' split patterns understand it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Latin letters, without the one whose lower case has a mark of its own.
LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u017f"

#: Pieces that merges never cross: plain words with the one space before them,
#: the punctuation that ends them, anything else up to white space, white space.
PIECE = re.compile(
    f" ?[{LETTER}]+(?=[{SPACE}.,;:!?]|$)|[.,;:!?]+(?=[{SPACE}]|$)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

#: White space beyond ASCII, and the letter whose lower case has a mark of its own: such texts are cut by ``PIECE``.
OTHER = re.compile(r"[\x85\xa0\u0130\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: The first two bytes of these characters in UTF-8.
OTHER_BYTES = [0xC285, 0xC2A0, 0xC4B0, 0xE19A, 0xE280, 0xE281, 0xE380]

PLAIN = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")

#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = np.arange(256, dtype="<u2")
BYTE_LETTERS[[b not in PRINTABLE for b in range(256)]] = np.arange(0x100, 0x200 - len(PRINTABLE))

#: Characters of distinct pieces that a worker process remembers; ten million take about 340 MB.
MEMORY = 10_000_000

#: Bytes of text handled at once.
SLICE = 4_000_000


def piece_starts(data: bytes, bounds: np.ndarray, whole: list[bytes]) -> np.ndarray:
    """Where pieces that merges never cross begin in joined texts.

    ``bounds`` has the start of each text and the end of the last one.  Texts
    that contain one of the strings ``whole`` are one piece.
    """
    chars = np.frombuffer(data, np.uint8)
    space = (chars == 32) | (chars - 9 < 5)
    closes = np.append(space[1:], True)  # white space or the text's end follows
    closes[bounds[1:] - 1] = True
    starts = space & ~closes  # the last white space before a word
    starts[1:] |= space[1:] & ~space[:-1]
    starts[1:] |= space[:-1] & (chars[:-1] != 32) & ~space[1:]

    marks = np.flatnonzero(((chars == 44) | (chars == 46)) & closes)
    marks = marks[marks > 1]
    last, lead = chars[marks - 1], chars[marks - 2]
    ascii_word = (last - 48 < 10) | ((last | 32) - 97 < 26)
    latin = (lead == 0xC3) & (last != 0x97) & (last != 0xB7) | (lead == 0xD0) | (lead == 0xD1)
    starts[marks[ascii_word | latin & (last >= 0x80) & (last < 0xC0)]] = True

    starts[bounds[:-1][bounds[:-1] < len(data)]] = True
    leads = np.flatnonzero(chars[:-1] >= 0xC2)
    pairs = chars[leads].astype(np.uint16) << 8 | chars[leads + 1]
    for i in np.unique(np.searchsorted(bounds, leads[np.isin(pairs, OTHER_BYTES)], "right") - 1).tolist():
        first, end = bounds[i : i + 2].tolist()
        text = data[first:end].decode()
        if OTHER.search(text):
            starts[first:end] = False
            starts[[first + at for at in accumulate((len(p.encode()) for p in PIECE.findall(text)[:-1]), initial=0)]] = True
    for string in whole:
        at = data.find(string)
        while at >= 0:
            first, end = bounds[(i := np.searchsorted(bounds, at, "right")) - 1 : i + 1].tolist()
            starts[first + 1 : end] = False
            at = data.find(string, end)
    return np.flatnonzero(starts)


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``.

    For tokenizers that split at white space before merging (byte-level and
    word-end BPE), a text's ids are those of its pieces one after the other, so
    each different piece is looked up once per slice of text.  New plain words
    go straight to the tokenizer's merge model.  Texts that contain one of the
    tokenizer's special strings go to the tokenizer whole.
    """

    def __init__(self, path: str, memory: int = MEMORY):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = Tokenizer(self.tokenizer.model)
        self.lowers = self._encode(["A"]) == self._encode(["a"])
        self.drops_blank = self._encode([" a"]) == self._encode(["a"])
        probes = [" The", "the", " Été", "Straße", " international"]
        self.direct = self._merge(probes) == self._encode(probes) and not any(PLAIN.fullmatch(s.decode()) for s in self.special)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}  # pieces not met since ``known`` was begun
        self.held, self.memory = 0, memory

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _merge(self, words: list[str]) -> list[bytes]:
        """Ids of plain words, without the steps that leave these as they are."""
        joined = "\n".join(words)
        if self.lowers:
            joined = joined.lower()
        if self.drops_blank:
            joined = joined.replace(" ", "")
        letters = BYTE_LETTERS[np.frombuffer(joined.encode(), np.uint8)].tobytes().decode("utf-16-le").split(chr(BYTE_LETTERS[10]))
        found = self.merges.encode(letters, is_pretokenized=True, add_special_tokens=False)
        ids = array("I", found.ids).tobytes()
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        return [ids[4 * a : 4 * b] for a, b in pairwise(accumulate(sizes.tolist(), initial=0))]

    def _learn(self, new: list[str]) -> None:
        plain = [p for p in new if PLAIN.fullmatch(p)] if self.direct else []
        if plain:
            self.known.update(zip(plain, self._merge(plain)))
            new = [p for p in new if p not in self.known]
        self.known.update(zip(new, self._encode(new)))

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """Ids of different pieces; those met least recently are forgotten once too many are held."""
        if self.held > self.memory // 2:
            self.known, self.earlier, self.held = {}, self.known, 0
        found = list(map(self.known.get, pieces))
        missing = [p for p, ids in zip(pieces, found) if ids is None]
        if missing:
            again = {p: ids for p in missing if (ids := self.earlier.get(p)) is not None}
            self.known.update(again)
            self._learn([p for p in missing if p not in again])
            self.held += sum(map(len, missing))
            found = list(map(self.known.__getitem__, pieces))
        return found

    def _slice(self, data: bytes, bounds: np.ndarray) -> Iterator[bytes]:
        starts = piece_starts(data, bounds, self.special)
        offsets = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
        ids = pa.array(self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, offsets, joined = ids.take(pieces.indices).buffers()
        ends = np.frombuffer(offsets, np.int64)[np.searchsorted(starts, bounds)].tolist()
        joined = memoryview(joined or b"")
        for first, end in pairwise(ends):
            yield bytes(joined[first:end])

    def ids(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not len(texts):
            return
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string()).fill_null("")
        _, offsets, joined = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first = 0
        while first < len(texts):
            end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE, "right")) - 1)
            if bounds[end] > bounds[first]:
                yield from self._slice(joined[int(bounds[first]) : int(bounds[end])].to_pybytes(), bounds[first : end + 1] - bounds[first])
            else:
                yield from repeat(b"", end - first)
            first = end


@lru_cache(maxsize=1)
def text_encoder(path: str, memory: int = MEMORY) -> TextEncoder:
    """The worker process's encoder for a tokenizer file."""
    return TextEncoder(path, memory)

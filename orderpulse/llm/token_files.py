"""Token ids in compressed files that readers open at single documents.

A file holds one zstandard frame per document, each with its own checksum, then
two frames that zstandard readers skip: the documents' ids in order, and a seek
table in the published seekable format (sizes and checksum of every frame), so
the file also decompresses as a whole with any zstandard tool.

    document frames | skippable: ids | skippable: seek table, footer

Ids are little-endian, 16 bits wide if the vocabulary allows it, else 32.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.shared import new_file, open_folder
from orderpulse.llm.tokens import text_encoder

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
#: Of each frame: its compressed size, its size, the low half of its content's XXH64.
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Of each document: its id, and whether that is null.
DOCUMENT = np.dtype([("doc_id", "<i8"), ("is_null", "u1")])
#: Characters of distinct pieces of text that the encoder remembers, beside the sorted rows that Spark holds.
MEMORY = 4_000_000


class TokenFileWriter:
    """Writes documents' ids to a binary stream; ``close`` adds the tables."""

    def __init__(self, out, width: int):
        self.out, self.width = out, width
        self.compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        self.documents: list[tuple[int, int]] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype(f"<u{self.width}").tobytes()
        frame = self.compress(data)
        self.out.write(frame)
        self.documents.append((doc_id or 0, doc_id is None))
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        documents = np.array(self.documents, DOCUMENT).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(documents) + 1) + documents + bytes([self.width]))
        entries = np.array(self.entries, ENTRY).tobytes()
        self.out.write(struct.pack("<II", SEEK_TABLE, len(entries) + FOOTER.size) + entries)
        self.out.write(FOOTER.pack(len(self.entries), 0x80, SEEKABLE))


class TokenFile:
    """Reads documents by their place in a token file, each frame by itself."""

    def __init__(self, source):
        self.source = source
        source.seek(0, 2)
        end = source.tell()
        n, _, magic = FOOTER.unpack(self._read(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError("not a token file, or one cut short")
        at = end - FOOTER.size - n * ENTRY.itemsize
        self.entries = np.frombuffer(self._read(at, n * ENTRY.itemsize), ENTRY)
        at -= 8 + n * DOCUMENT.itemsize + 1
        self.documents = np.frombuffer(self._read(at, n * DOCUMENT.itemsize), DOCUMENT)
        self.width = self._read(at + n * DOCUMENT.itemsize, 1)[0]
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.decompress = zstandard.ZstdDecompressor().decompress

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def __len__(self) -> int:
        return len(self.entries)

    def doc_id(self, i: int) -> int | None:
        return None if self.documents["is_null"][i] else int(self.documents["doc_id"][i])

    def ids(self, i: int) -> np.ndarray:
        """The i-th document's ids; raises if its frame was damaged."""
        data = self.decompress(self._read(int(self.starts[i]), int(self.entries["packed"][i])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.entries["checksum"][i]:
            raise ValueError(f"document {i} does not match its checksum")
        return np.frombuffer(data, f"<u{self.width}")


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[str, int, int]]:
    """Encode every whole text and write the ids to ``folder`` in ascending order of the ids.

    Each text's ids are followed by ``end_id``; a null or empty text has that one
    alone.  Null document ids come first and repeated ones stay, in order of
    their text.  Returns (file name, documents, ids) per file, in order of their
    documents.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, MEMORY)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        name, total, end = f"part-{TaskContext.get().partitionId():06d}.tokens", 0, np.array([end_id], "<u4")
        with new_file(folder, name) as out:
            writer = TokenFileWriter(out, width)
            for batch in batches:
                for doc_id, data in zip(batch.column(0).to_pylist(), encoder.ids(batch.column(1))):
                    ids = np.concatenate([np.frombuffer(data, "<u4"), end])
                    writer.add(doc_id, ids)
                    total += len(ids)
            writer.close()
        yield pa.RecordBatch.from_pylist([{"name": name, "n_docs": len(writer.entries), "n_ids": total}])

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(write, "name string, n_docs long, n_ids long").collect()  # a row per file
    return sorted(tuple(r) for r in written if r.n_docs)


def read_token_files(
    spark: SparkSession, folder: str, files: Iterable[tuple[str, int, int]], doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read documents back from token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one, over all files.
    ``ids`` is binary, unsigned 32-bit little-endian.  With ``doc_ids``, only
    those documents are decompressed.
    """
    files = list(files)
    names = [name for name, _, _ in files]
    starts = [0, *accumulate(n for _, _, n in files)]
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    columns = ["doc_id", "start", "n_tokens", "ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for index in (i for batch in batches for i in batch.column(0).to_pylist()):
            with files.open_input_file(f"{root}/{names[index]}") as source:
                tokens = TokenFile(source)
                sizes = tokens.entries["size"].astype(np.int64) // tokens.width
                begins = starts[index] + np.concatenate([[0], np.cumsum(sizes)])
                places = range(len(tokens))
                if wanted is not None:
                    places = np.flatnonzero(np.isin(tokens.documents["doc_id"], wanted) & (tokens.documents["is_null"] == 0))
                for first in range(0, len(places), 500):
                    part = places[first : first + 500]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([tokens.doc_id(i) for i in part], pa.int64()),
                            pa.array([int(begins[i]) for i in part], pa.int64()),
                            pa.array([int(sizes[i]) for i in part], pa.int64()),
                            pa.array([tokens.ids(i).astype("<u4").tobytes() for i in part], pa.binary()),
                        ],
                        columns,
                    )

    each = spark.range(0, len(files), 1, max(1, len(files)))
    return each.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")

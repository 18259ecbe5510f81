"""Near copies of documents, by order-aware min-hash and alignment.

A text's shingles are its runs of five words, each told apart by its occurrence.
A sketch picks the few shingles with the least hash and keeps them in text order,
so it agrees between two texts about as often as both the shingles and their
order do.  Texts that share a sketch are candidates; aligning their shingles
within a band decides.  Linked texts form classes, however long the chain.

Exact copies meet by a hash of their words first and go on as one text.  A few
sketches are then compared one after the other: each text of a sketch's group meets
one leader, and classes merge before the next, so that a text in a large cluster is
compared about once.  The texts of groups that still fall into several classes
meet by their rarest shingles: two texts that are similar enough share one of
these, so no pair of them is missed, while what a whole group has in common, such
as a template, brings no pairs together.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.contamination import MULTIPLIER, NONE, _mixed, run_hashes, word_hashes
from orderpulse.llm.shared import stored

SHINGLE = 5
#: Sketches per text and shingles per sketch: two texts at a similarity of 0.8 share none once in 40,000 pairs.
SKETCHES, PICKED = 20, 4
SEEDS = _mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * MULTIPLIER)
#: How far apart aligned shingles may lie, as a share of the longer text.
BAND = 0.3
#: The sketches, first and number, whose groups meet their leader in each round.
LEADER_ROUNDS = ((0, 1), (1, 3), (4, 6))
#: Draws of leaders, in each round, among the texts that share a rare shingle.
RARE_DRAWS = (range(8), range(8, 40))
#: Width of a band of lengths, as a factor.
LENGTHS = 1.04
#: Rows in one file of ids and hashes, and pairs that one task aligns.
ROWS, PAIRS = 500_000, 1_000
#: Rows that Python holds at a time.
SLICE = 200


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def shingles(text: str | None) -> tuple[bytes, np.ndarray]:
    """A digest of the text's words and its shingles in order; a text of fewer words is one shingle."""
    words, bounds = word_hashes([(text or "").encode()])
    digest = xxhash.xxh3_128_digest(words.tobytes())
    runs = run_hashes(words, bounds, min(SHINGLE, max(1, len(words))))
    runs = runs[runs != NONE]
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]))
    occurrence = np.arange(len(runs)) - np.repeat(new, np.diff(np.append(new, len(runs))))
    if occurrence.any():
        runs[order] = _mixed(ranked + occurrence.astype(np.uint64) * MULTIPLIER)
    return digest, runs


def sketches(runs: np.ndarray) -> np.ndarray:
    """Hashes of the least shingles under each seed, in text order."""
    if not len(runs):
        return np.zeros(0, np.int64)
    out, picked = np.zeros(SKETCHES, np.uint64), min(PICKED, len(runs))
    step = max(1, 1_000_000 // len(runs))
    for first in range(0, SKETCHES, step):
        seeds = SEEDS[first : first + step, None]
        ranks = (runs[None, :] ^ seeds) * MULTIPLIER
        ranks ^= ranks >> np.uint64(32)
        least = np.argpartition(ranks, picked - 1, axis=1)[:, :picked] if picked < len(runs) else np.tile(np.arange(picked), (len(seeds), 1))
        least.sort(axis=1)
        total = seeds[:, 0].copy()
        for i in range(picked):
            total = _mixed(total * MULTIPLIER + runs[least[:, i]])
        out[first : first + step] = total
    return out.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of shingles, of both texts together, that an alignment within the band pairs up.

    Shingles are unique, so the best alignment is the longest run of common ones
    whose places rise in both texts.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= BAND * max(len(a), len(b)) + 1
    j = j[near][np.argsort(i[near])]
    if len(j) > 1 and (np.diff(j) < 0).any():
        ends: list[int] = []
        for place in j.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        common = len(ends)
    else:
        common = len(j)
    return common / (len(a) + len(b) - common) if len(a) else 1.0


def connected(links: DataFrame) -> DataFrame:
    """``id, class_id`` of all ends of ``links`` (``a, b``): the least id that links reach.

    Every round takes the least label among neighbours and then that label's own
    label, which halves long chains.  Each round is stored, and only a count of
    changes returns to the driver.
    """
    files = 1 + 2 * links.count() // ROWS
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links", files)
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("class_id"))
    labels = stored(labels, "labels", files)
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("class_id").alias("near"))
        least = labels.join(near, labels.id == near.a).select("id", F.least("class_id", "near").alias("next"), F.col("class_id").alias("was"))
        jump = labels.select(F.col("id").alias("next"), F.col("class_id").alias("root"))
        step = stored(least.join(jump, "next").select("id", F.least("next", "root").alias("class_id"), "was"), "labels", files)
        labels = step.select("id", "class_id")
        if step.filter("class_id <> was").isEmpty():
            return labels


def _mixed_groups(members: DataFrame, draws: Iterable[int] = range(1)) -> DataFrame:
    """The ``members`` (``shared, id, n, label, place``) of groups that share something but are in several classes so far.

    Each comes with its group's leaders, one a row, as ``other``.  Each draw takes one among
    all texts of a group, so most likely from its largest class.
    """
    orders = [F.struct(F.xxhash64("id", "shared", F.lit(i)).alias("rank"), "id", "n", "label", "place") for i in draws]
    drawn = F.array(*map(F.min, orders)).alias("drawn")
    groups = members.groupBy("shared").agg(drawn, F.min("label").alias("least"), F.max("label").alias("most"))
    groups = groups.filter("least <> most").select("shared", F.explode("drawn").alias("other"))
    return members.select("shared", "id", "n", "label", "place").join(groups, "shared")


def _pairs(met: DataFrame, tested: DataFrame | None) -> DataFrame:
    """Pairs ``a < b`` of ``id`` and ``other.id`` that were not tested before, with their classes."""
    first = F.col("id") < F.col("other.id")
    pairs = met.select(
        F.least("id", "other.id").alias("a"),
        F.greatest("id", "other.id").alias("b"),
        F.when(first, F.col("label")).otherwise(F.col("other.label")).alias("label_a"),
        F.when(first, F.col("other.label")).otherwise(F.col("label")).alias("label_b"),
    ).distinct()
    return pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")


def _similar_enough(met: DataFrame, similarity: float) -> DataFrame:
    """Rows whose text and ``other`` are of two classes and have enough shingles left from their ``place`` on."""
    left = F.least(F.col("n") - F.col("place"), F.col("other.n") - F.col("other.place"))
    enough = left >= similarity / (1 + similarity) * (F.col("n") + F.col("other.n")) - 1e-6
    return met.filter((F.col("label") != F.col("other.label")) & enough)


def _rare_shingles(texts: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of ``texts`` (``id, n, label``) as ``shared``, with their ``place`` in the text's order.

    Two texts sorted by one order of all shingles, the rarest first, have their first
    common shingle near the start of both, or too few are left to reach the similarity.
    """

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            hashes = [np.frombuffer(held, np.int64) for held in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(own) for own in hashes])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(hashes))], ["id", "shingle"])

    held = runs.mapInArrow(flat, "id long, shingle long")
    common = held.groupBy("shingle").agg(F.count("*").alias("n_texts")).filter("n_texts > 1")
    ordered = held.join(common, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n_texts", "shingle"))).alias("common"))
    # shingles that no other text has come first and need no rows
    placed = texts.join(ordered, "id").select("id", "n", "label", F.size("common").alias("n_common"), F.posexplode("common").alias("at", "found"))
    placed = placed.select("id", "n", "label", (F.col("n") - F.col("n_common") + F.col("at")).alias("place"), F.col("found.shingle").alias("shared"))
    return stored(placed.filter(F.col("place") <= F.col("n") * (1 - similarity) + 1e-6), "rare-shingles")


def _met_by_rare_shingles(placed: DataFrame, similarity: float) -> DataFrame:
    """Texts of ``placed`` with every text of another class that may be similar enough as ``other``.

    How near to its start a text must hold the first common shingle depends on the
    other's length, so the shorter and the longer text meet by shingle and bands of lengths.
    """
    share = similarity / (1 + similarity)
    bands = math.ceil(-math.log(similarity) / math.log(LENGTHS)) + 1
    banded = placed.withColumn("own", F.floor(F.log("n") / math.log(LENGTHS) + 1e-9))
    banded = banded.withColumn("gap", F.explode(F.sequence(F.lit(0), F.lit(bands))))

    def within(least_other: Column) -> Column:
        return F.col("n") - F.col("place") >= share * (F.col("n") + least_other) - 1e-3

    key = ["shared", "band", "gap"]
    short = banded.filter(within(F.greatest(F.col("n"), F.pow(F.lit(LENGTHS), F.col("own") + F.col("gap"))))).withColumn("band", F.col("own"))
    long = banded.withColumn("band", F.col("own") - F.col("gap"))
    long = long.filter(within(F.greatest(similarity * F.col("n"), F.pow(F.lit(LENGTHS), "band"))))
    long = long.select(*key, F.col("label").alias("other_label"), F.struct("id", "n", "label", "place").alias("other"))
    met = short.select(*key, "label").distinct().join(long.select(*key, "other_label").distinct(), key).filter("label <> other_label")
    met = met.join(short.select(*key, "label", "id", "n", "place"), [*key, "label"]).join(long, [*key, "other_label"])
    return _similar_enough(met.filter("n <= other.n"), similarity)


def _renamed(table: DataFrame, column: str, classes: DataFrame) -> DataFrame:
    """``table`` with the classes in ``column`` replaced by those they were merged into."""
    merged = classes.toDF("old_class", "new_class")
    out = table.join(merged, table[column] == merged.old_class, "left")
    return out.withColumn(column, F.coalesce("new_class", column)).drop("old_class", "new_class")


def near_duplicate_classes(
    docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's class: ``doc_id, class_id``, the least id among its direct and indirect near copies.

    Words are runs of letters, digits and characters beyond ASCII, without regard
    to ASCII case.  A document without copies is its own class.  Null, empty and
    wordless texts are copies of each other.  Ids must be whole numbers and
    unique; rows without an id form no class and come back with a null one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            signed = [shingles(t) for t in batch.column(1).to_pylist()]
            columns = [
                batch.column(0),
                pa.array([digest for digest, _ in signed], pa.binary()),
                pa.array([len(runs) for _, runs in signed], pa.int64()),
                pa.array([sketches(runs) for _, runs in signed], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "n", "sketches"])

    signed = stored(rows.mapInArrow(sign, "id long, digest binary, n long, sketches array<long>"), "signatures")
    texts = signed.filter("id is not null").groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketches").alias("sketches"))
    texts = stored(texts, "texts")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            alike = [
                aligned_similarity(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) >= similarity
                for x, y in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())
            ]
            columns = [*batch.columns[:4], pa.array(alike, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "label_a", "label_b", "alike"])

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            runs = [shingles(t)[1].tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.binary())], ["id", "runs"])

    def shingles_of(ids: DataFrame) -> DataFrame:
        return stored(rows.join(ids, "id", "left_semi").mapInArrow(shingled, "id long, runs binary"), "shingles")

    def compared(pairs: DataFrame, n_pairs: int, runs: DataFrame) -> DataFrame:
        held = pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
        held = held.select("a", "b", "label_a", "label_b", "runs_a", "runs_b")
        return stored(held.mapInArrow(align, "a long, b long, label_a long, label_b long, alike boolean"), "aligned", 1 + n_pairs // PAIRS)

    def merged_classes(checked: DataFrame) -> DataFrame | None:
        links = checked.filter("alike").select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
        return None if links.isEmpty() else connected(links)

    def with_merged(labels: DataFrame | None, merged: DataFrame | None) -> DataFrame | None:
        if labels is None or merged is None:
            return merged if labels is None else labels
        return stored(_renamed(labels, "class_id", merged).union(merged.join(labels, "id", "left_anti")), "labels")

    def renamed(found: DataFrame) -> DataFrame:
        return found if labels is None else _renamed(found, "label", labels)

    def sketched(first: int, count: int) -> DataFrame:
        """Texts by the sketches they share, with their classes so far."""
        return renamed(texts.select("id", "n", F.col("id").alias("label"), F.lit(0).alias("place"), F.explode(F.slice("sketches", first + 1, count)).alias("shared")))

    tested = labels = None

    def compare(met: DataFrame, runs: DataFrame | None = None) -> None:
        """Align the texts that met, unless done before, and merge their classes."""
        nonlocal tested, labels
        pairs = stored(_pairs(met, tested), "pairs")
        if n_pairs := pairs.count():
            if runs is None:
                runs = shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
            checked = compared(pairs, n_pairs, runs)
            labels = with_merged(labels, merged_classes(checked))
            now = checked.select("a", "b")
            tested = now if tested is None else tested.union(now)

    for first, count in LEADER_ROUNDS:
        compare(_similar_enough(_mixed_groups(sketched(first, count)), similarity))
    mixed = stored(_mixed_groups(sketched(0, SKETCHES)).select("id", "n", "label").distinct(), "mixed")
    if not mixed.isEmpty():
        runs = shingles_of(mixed)
        placed = _rare_shingles(mixed, runs, similarity)
        for draws in RARE_DRAWS:
            compare(_similar_enough(_mixed_groups(renamed(placed), draws), similarity), runs)
        compare(_met_by_rare_shingles(renamed(placed), similarity), runs)
    first = texts.select("digest", F.col("id").alias("text_id"))
    out = signed.filter("id is not null").select("id", "digest").join(first, "digest")
    if labels is None:
        out = out.withColumn("class_id", F.col("text_id"))
    else:
        named = labels.select(F.col("id").alias("text_id"), "class_id")
        out = out.join(named, "text_id", "left").withColumn("class_id", F.coalesce("class_id", "text_id"))
    without_id = signed.filter("id is null").select("id", F.lit(None).cast("long").alias("class_id"))
    return out.select("id", "class_id").union(without_id).withColumnRenamed("id", "doc_id")


def remove_near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each class, that with the least id; columns unchanged, rows without an id kept."""
    classes = near_duplicate_classes(docs, similarity, id_col=id_col, text_col=text_col)
    copies = stored(classes.filter("doc_id <> class_id").select(F.col("doc_id").alias(id_col)), "copies")
    return docs.join(copies, id_col, "left_anti").select(docs.columns)

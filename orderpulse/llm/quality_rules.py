"""Quality rules on whole texts, and removal of lines that many documents of a host repeat.

Everything here is a DataFrame expression: lines of every length are hashed and
counted per host with partial aggregates, and only lines above the limit are joined
back.  The first document with such a line keeps it, so no text is lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.shared import stored

#: Low bits of a window's key that hold its place in the text; longer texts, where the rest would be too few, use wider keys.
PLACE_BITS = 16


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words of ``words`` inside 3-word windows that occur twice or more.

    A window's key is a hash of its words over its place, so sorting the keys
    brings equal windows together; each repeated window then adds the words that
    the repeated one before it does not cover.
    """
    high = F.lit(~((1 << PLACE_BITS) - 1))
    low = F.lit((1 << PLACE_BITS) - 1)

    def packed(i):
        return F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).bitwiseAND(high).bitwiseOR(i.cast("long"))

    def wide(i):
        return F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.cast("long").alias("i"))

    places = F.sequence(F.lit(0), F.size("words") - 3)
    short, enough = F.size("words") < (1 << PLACE_BITS), F.size("words") >= 3
    df = df.withColumns(
        {
            "keys": F.sort_array(F.when(enough & short, F.transform(places, packed))),
            "wide_keys": F.sort_array(F.when(enough & ~short, F.transform(places, wide))),
        }
    )

    def same(x, y):
        return F.coalesce(x.bitwiseXOR(y).bitwiseAND(high) == 0, F.lit(False))

    repeated = F.transform(
        F.filter("keys", lambda x, j: same(x, F.get("keys", j + 1)) | same(x, F.when(j > 0, F.get("keys", j - 1)))),
        lambda x: x.bitwiseAND(low),
    )
    wide_repeated = F.transform(
        F.filter(
            "wide_keys",
            lambda x, j: F.coalesce(x.h == F.get("wide_keys", j + 1).h, F.lit(False))
            | F.coalesce(x.h == F.when(j > 0, F.get("wide_keys", j - 1)).h, F.lit(False)),
        ),
        lambda x: x.i,
    )
    df = df.withColumn("repeated", F.sort_array(F.coalesce(repeated, wide_repeated, F.array().cast("array<long>"))))
    gaps = F.transform("repeated", lambda x, j: F.least(F.lit(3).cast("long"), F.coalesce(F.get("repeated", j + 1) - x, F.lit(3))))
    return df.withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)).drop(
        "keys", "wide_keys", "repeated"
    )


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed`` of every whole text.

    A null text has no words.  ``n_dup_lines`` counts lines with a word that
    equal an earlier line.  A text fails with under 50 words, or with more than
    half of them in repeated 3-word windows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    df = docs.select(F.col(id_col), text.alias("text"), _words(text).alias("words"), lines.alias("lines"))
    measured = _repeated_words(df).select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )
    return measured.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _normalised(text: Column) -> Column:
    """Lower case, digits as 0 and single blanks, so that dates and counters do not hide a repeated line."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"\d+", "0"), r"[ \t\x0b-\r]{2,}|[\t\x0b-\r]", " ")


def host_lines(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """``id, host, copy, line, n`` of every line with a word: hashes of its text and of itself, and its words."""
    lines = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(host_col, F.lit("")).alias("host"),
        F.xxhash64(text_col).alias("copy"),
        F.explode(F.split(_normalised(F.col(text_col)), "\n")).alias("text"),
    )
    lines = lines.withColumn("text", F.trim("text")).filter("text <> ''")
    n_words = F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    return lines.select("id", "host", "copy", F.xxhash64("text").alias("line"), n_words.alias("n"))


def frequent_lines(lines: DataFrame, max_docs: int) -> DataFrame:
    """``host, line`` of ``host_lines`` found in more than ``max_docs`` different texts of a host.

    Exact copies of a text count once.
    """
    per_text = lines.select("host", "line", "copy").distinct()
    return per_text.groupBy("host", "line").agg(F.count("*").alias("n_docs")).filter(F.col("n_docs") > max_docs).select("host", "line")


def apply_quality_rules(
    docs: DataFrame,
    max_docs: int = 20,
    min_left: int = 30,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The measures of ``text_measures`` with ``n_removed``, ``removed_lines`` and the verdict ``kept``.

    ``n_removed`` counts the words of lines that over ``max_docs`` texts of the
    document's host repeat, and ``removed_lines`` has their hashes.  Of the documents
    that pass the base rules, the one with the least id keeps such a line.  A document
    that passes the base rules is rejected if less than ``min_left`` percent of its words
    remain; if it is the one that keeps some line, it stays whole instead, so that of many
    near copies one survives and no line is lost.  A null host is a host of its own.  Returns a row per document; ids must be unique, null ids are kept
    with nothing removed.
    """
    lines = stored(host_lines(docs, id_col, host_col, text_col), "lines")
    frequent = stored(frequent_lines(lines, max_docs), "frequent-lines")
    repeated = stored(lines.filter("id is not null").join(frequent, ["host", "line"]).select("id", "host", "line", "n"), "repeated-lines")
    measures = stored(text_measures(docs, id_col, text_col), "measures")
    passed = measures.filter(~F.col("base_failed")).select(F.col(id_col).alias("id"))
    first = stored(repeated.join(passed, "id").groupBy("host", "line").agg(F.min("id").alias("first_id")), "first-lines")
    marked = repeated.join(first, ["host", "line"], "left").withColumn("stays", F.col("id").eqNullSafe(F.col("first_id")))
    removed = marked.groupBy(F.col("id").alias(id_col)).agg(
        F.sum(F.when(~F.col("stays"), F.col("n"))).alias("n_removed"),
        F.collect_set(F.when(~F.col("stays"), F.col("line"))).alias("removed_lines"),
        F.max("stays").alias("keeps_line"),
    )
    out = measures.join(removed, id_col, "left").withColumn("n_removed", F.coalesce("n_removed", F.lit(0)).cast("long"))
    enough = 100 * (F.col("n_words") - F.col("n_removed")) >= min_left * F.col("n_words")
    out = out.withColumn("whole", ~enough & F.coalesce("keeps_line", F.lit(False)))
    out = out.withColumn("kept", ~F.col("base_failed") & (enough | F.col("whole")))
    cut = ~F.col("whole") & (F.col("n_removed") > 0)
    out = out.withColumn("removed_lines", F.when(cut, F.col("removed_lines"))).withColumn("n_removed", F.when(cut, F.col("n_removed")).otherwise(0))
    return out.drop("whole", "keeps_line")


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents that the quality rules keep, without the lines that their host repeats; other columns unchanged.

    Rows without an id stay as they are.
    """
    verdicts = apply_quality_rules(docs, id_col=id_col, host_col=host_col, text_col=text_col)
    verdicts = verdicts.filter(F.col("kept").eqNullSafe(False) | F.col("removed_lines").isNotNull())
    changes = stored(verdicts.select(F.col(id_col).alias("changed_id"), F.struct("kept", "removed_lines").alias("change")), "changes")
    joined = docs.withColumn("original", F.struct(*docs.columns)).select("original").join(
        changes, F.col(f"original.{id_col}") == F.col("changed_id"), "left"
    )
    text, gone = F.col(f"original.{text_col}"), F.col("change.removed_lines")
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(gone, F.xxhash64(F.trim(_normalised(line)))))
    cleaned = F.when(gone.isNull(), text).otherwise(F.array_join(left, "\n"))
    columns = [cleaned.alias(c) if c == text_col else F.col(f"original.{c}") for c in docs.columns]
    return joined.filter(F.coalesce("change.kept", F.lit(True))).select(columns)
